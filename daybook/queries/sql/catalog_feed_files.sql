WITH named AS (
    SELECT *, CASE WHEN regexp_full_match(folded, 'TRANSACTIONFILE\d{8}\.TXT') THEN 'orders'
                   WHEN regexp_full_match(folded, '(?s)\d{4}.{4}\.CDT') THEN 'movements'
                   WHEN regexp_full_match(folded, '(?s)\d{4}.{4}\.CDP') THEN 'stock' END AS feed
    FROM (SELECT *, translate(file_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
          FROM feed_files)
), stamps AS (
    SELECT file_id, feed, modified_at,
           CAST(try_strptime(CASE WHEN feed = 'orders' THEN file_name[16:23]
                                  ELSE (year(modified_at) + shift) || file_name[1:4] END,
                             '%Y%m%d') AS DATE) AS stamp
    FROM named, (VALUES (-1), (0), (1)) years(shift)
    WHERE feed IS NOT NULL
), nearest AS (
    SELECT * FROM stamps WHERE year(stamp) > 0
    QUALIFY row_number() OVER (PARTITION BY file_id
                               ORDER BY abs(stamp - CAST(modified_at AS DATE)), stamp) = 1
)
SELECT file_id, f.file_name, n.feed, n.stamp - 1 AS business_date,
       n.feed IS NOT NULL AND row_number() OVER (PARTITION BY n.feed, n.stamp
                                                 ORDER BY f.modified_at DESC, file_id) = 1 AS chosen
FROM feed_files f LEFT JOIN nearest n USING (file_id)
