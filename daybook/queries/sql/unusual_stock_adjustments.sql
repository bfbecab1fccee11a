WITH sized AS (
    SELECT row_pos, business_date, ean, acttype, qty, median(abs(qty)) OVER (PARTITION BY ean) AS median_size
    FROM movement_feed WHERE acttype IN ('CC', 'OH', 'KA', 'KW')
    QUALIFY count(*) OVER (PARTITION BY ean) >= 8
)
SELECT *, (abs(qty) - median_size) / greatest(median_deviation, 1) AS score
FROM (SELECT *, median(abs(abs(qty) - median_size)) OVER (PARTITION BY ean) AS median_deviation FROM sized)
WHERE score > 10
