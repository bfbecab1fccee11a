-- uses: catalog_feed_files
SELECT c.business_date, c.feed, c.file_id, c.file_name, strftime(c.business_date, '%m%d%Y') AS day_folder,
       CASE c.feed WHEN 'orders' THEN 'IPS_DAILY_NO_LINE_NUM.TXT' WHEN 'movements' THEN 'IPS_INV.CDT'
                   ELSE 'LOCKED.CDP' END AS staged_name,
       (SELECT count(*) - 1 FROM catalog_feed_files o
        WHERE o.business_date = c.business_date AND o.feed = c.feed) AS superseded,
       (SELECT count(*) FROM feed_lines l WHERE l.file_id = c.file_id) AS line_count,
       (SELECT CAST(coalesce(sum(octet_length(raw_line)), 0) AS BIGINT) FROM feed_lines l
        WHERE l.file_id = c.file_id) AS byte_count
FROM catalog_feed_files c
WHERE c.chosen
