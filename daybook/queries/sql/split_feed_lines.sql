-- uses: catalog_feed_files, repair_feed_encoding
-- Every non-empty line of a feed as a list of fields, with the reason if it is malformed.
WITH pieces AS (
    SELECT row_pos, file_id, feed, business_date, chosen,
           CASE WHEN feed = 'orders'
                THEN regexp_extract_all(replaced_text || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
                ELSE regexp_extract_all(replaced_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) END AS raw
    FROM repair_feed_encoding JOIN catalog_feed_files USING (file_id)
    WHERE feed IS NOT NULL AND replaced_text <> ''
), unquoted AS (
    SELECT * EXCLUDE (raw),
           [nullif(CASE WHEN regexp_full_match(piece, '"(?:[^"]|"")*"')
                        THEN replace(piece[2:-2], '""', '"') ELSE piece END, '') FOR piece IN raw] AS f
    FROM pieces
)
SELECT *, CASE
    WHEN len(f) <> CASE WHEN feed = 'orders' THEN 22 ELSE 13 END THEN 'field_count'
    WHEN TRY_CAST(regexp_extract(f[CASE WHEN feed = 'orders' THEN 13 ELSE 8 END], '^[+-]?\d+$') AS BIGINT)
         IS NULL THEN 'bad_qty'
    WHEN feed = 'orders' AND list_count(f[14:16]) <> list_count(
         [TRY_CAST(regexp_extract(amount, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(19, 4)) FOR amount IN f[14:16]])
         THEN 'bad_amount'
    WHEN feed = 'movements' AND TRY_CAST(regexp_extract(f[6], '^[+-]?\d+$') AS BIGINT) IS NULL THEN 'bad_ean'
    WHEN feed = 'movements' AND f[3] IS NULL THEN 'blank_whs'
    END AS reason
FROM unquoted
