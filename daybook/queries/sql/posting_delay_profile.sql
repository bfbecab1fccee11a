-- uses: posting_dates
WITH daily AS (
    SELECT business_date, count(*) AS line_count, count(*) - count(delay) AS unreadable_lines,
           count(*) FILTER (delay > 0) AS late_lines, count(*) FILTER (delay < 0) AS early_lines,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (SELECT business_date, CAST(business_date - posted_on AS INTEGER) AS delay FROM posting_dates)
    GROUP BY business_date
)
SELECT * EXCLUDE (delays), delays[(95 * len(delays) + 99) // 100] AS p95_delay,
       delays[(99 * len(delays) + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM daily
