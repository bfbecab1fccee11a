WITH loaded AS (
    SELECT business_date, 'orders' AS feed, row_pos FROM order_feed
    UNION ALL SELECT business_date, 'movements', row_pos FROM movement_feed
    UNION ALL SELECT business_date, 'stock', row_pos FROM stock_feed
), calendar AS (
    SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE)
               AS business_date
    FROM loaded
), volumes AS (
    SELECT business_date, feed, count(row_pos) AS row_count
    FROM (SELECT business_date, unnest(['orders', 'movements', 'stock']) AS feed FROM calendar)
    LEFT JOIN loaded USING (business_date, feed)
    GROUP BY business_date, feed
), compared AS (
    SELECT v.*, (SELECT median(e.row_count) FROM volumes e
                 WHERE e.feed = v.feed AND v.business_date - e.business_date IN (7, 14, 21, 28)) AS expected
    FROM volumes v
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN expected IS NULL THEN 'no_history'
               WHEN row_count < expected / 2 THEN 'low' WHEN row_count > expected * 1.5 THEN 'high'
               ELSE 'ok' END AS status
FROM compared
