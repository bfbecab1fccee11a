-- uses: feed_intake
SELECT business_date, day_folder, staged_name, file_id,
       count(row_pos) OVER (PARTITION BY file_id ORDER BY row_pos) AS line_no,
       hex(raw_line) AS line_hex
FROM feed_intake LEFT JOIN feed_lines USING (file_id)
