-- What the frequent-items sketch estimates.
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month_start, ean, count(*) AS line_count
FROM movement_feed GROUP BY month_start, ean
