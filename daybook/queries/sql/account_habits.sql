-- The exact columns of the account segments.
SELECT billto, count(*) AS line_count, avg(abs(qty)) AS mean_units,
       count(*) FILTER (ext < 0) / count(*) AS return_share,
       count(*) FILTER (ext = 0) / count(*) AS free_share
FROM order_feed WHERE billto IS NOT NULL GROUP BY billto
