-- uses: split_feed_lines
SELECT row_pos, file_id, business_date, f[1] AS pubnum, f[2] AS filedate, f[3] AS whs, f[4] AS isbn10,
       f[5] AS ups, TRY_CAST(f[6] AS BIGINT) AS ean, f[7] AS transcode, TRY_CAST(f[8] AS BIGINT) AS qty,
       f[9] AS each_unit, f[10] AS dispcode, f[11] AS linenum, f[12] AS acttype, f[13] AS fromloc
FROM split_feed_lines
WHERE chosen AND feed = 'movements' AND reason IS NULL
