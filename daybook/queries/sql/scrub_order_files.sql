-- uses: catalog_feed_files, repair_feed_encoding
SELECT row_pos, file_id, business_date, encoding, translate(fallback_text, '"'',', '') AS line_text,
       length(fallback_text) - length(line_text) AS removed
FROM repair_feed_encoding JOIN catalog_feed_files USING (file_id)
WHERE chosen AND feed = 'orders'
