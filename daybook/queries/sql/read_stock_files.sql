-- uses: split_feed_lines
SELECT row_pos, file_id, business_date, f[1] AS f1, f[2] AS fdate, f[3] AS san, f[4] AS isbn10,
       f[5] AS f5, f[6] AS isbn, f[7] AS invcode, TRY_CAST(f[8] AS BIGINT) AS qty, f[9] AS column9,
       f[10] AS column10, f[11] AS column11, f[12] AS column12, f[13] AS column13
FROM split_feed_lines
WHERE chosen AND feed = 'stock' AND reason IS NULL
