-- uses: feed_intake
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE)
               AS business_date
    FROM feed_intake
), expected AS (
    SELECT business_date, unnest(['orders', 'movements', 'stock']) AS feed FROM calendar
)
SELECT business_date, feed, i.file_id, coalesce(i.line_count, 0) AS line_count,
       CASE WHEN i.file_id IS NULL THEN 'missing' WHEN i.line_count = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(nullif(i.line_count, 0)) OVER (PARTITION BY business_date) = 3 AS day_ready
FROM expected LEFT JOIN feed_intake i USING (business_date, feed)
