-- uses: catalog_feed_files
WITH pairs AS (
    SELECT business_date, feed, list(file_id ORDER BY modified_at DESC, file_id) AS ids
    FROM catalog_feed_files JOIN feed_files USING (file_id)
    WHERE feed IS NOT NULL
    GROUP BY business_date, feed HAVING count(*) > 1
), copies AS (
    SELECT file_id, raw_line, row_number() OVER (PARTITION BY file_id, raw_line) AS copy_no
    FROM feed_lines WHERE octet_length(raw_line) > 0
), counted AS (
    SELECT *, (SELECT count(*) FROM copies WHERE file_id = ids[1]) AS new_lines,
           (SELECT count(*) FROM copies WHERE file_id = ids[2]) AS old_lines,
           (SELECT count(*) FROM copies a JOIN copies b USING (raw_line, copy_no)
            WHERE a.file_id = ids[1] AND b.file_id = ids[2]) AS lines_same
    FROM pairs
)
SELECT business_date, feed, ids[1] AS file_id, ids[2] AS previous_file_id, lines_same,
       new_lines - lines_same AS lines_added, old_lines - lines_same AS lines_removed,
       lines_added + lines_removed > 0 AS changed
FROM counted
