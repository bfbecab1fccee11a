-- uses: split_feed_lines
SELECT row_pos, file_id, business_date, f[1] AS ordnum, f[2] AS otype, f[3] AS otypesra,
       f[4] AS ponumber, f[5] AS billto, f[6] AS billtoname, f[7] AS bcntry, f[8] AS shipto,
       f[9] AS shipname, f[10] AS isbn, f[11] AS title, f[12] AS client,
       TRY_CAST(f[13] AS BIGINT) AS qty, TRY_CAST(f[14] AS DECIMAL(19, 4)) AS ext,
       TRY_CAST(f[15] AS DECIMAL(19, 4)) AS price, TRY_CAST(f[16] AS DECIMAL(19, 4)) AS discount,
       f[17] AS currenttyp, f[18] AS rettyp, f[19] AS linekey, f[20] AS ingwhs, f[21] AS st_name,
       f[22] AS pdate
FROM split_feed_lines
WHERE chosen AND feed = 'orders' AND reason IS NULL
