-- uses: catalog_feed_files, repair_feed_encoding
WITH lines AS (
    SELECT file_id, split_part(replaced_text, ',', 2) AS stamp,
           row_number() OVER (PARTITION BY file_id ORDER BY row_pos) <= 10 AS sampled
    FROM repair_feed_encoding WHERE replaced_text <> ''
)
SELECT business_date, feed, file_id, count(*) FILTER (sampled) AS sample_lines,
       count(*) FILTER (sampled AND stamp <> strftime(business_date + 1, '%Y%m%d')) AS sample_mismatches,
       count(*) FILTER (stamp <> strftime(business_date + 1, '%Y%m%d')) AS file_mismatches,
       sample_mismatches > 0 AS warning
FROM catalog_feed_files LEFT JOIN lines USING (file_id)
WHERE chosen AND feed <> 'orders'
GROUP BY business_date, feed, file_id
