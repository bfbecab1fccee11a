-- uses: split_feed_lines
SELECT row_pos, file_id, feed, business_date, chosen, CAST(len(f) AS INTEGER) AS field_count, reason
FROM split_feed_lines
WHERE reason IS NOT NULL
