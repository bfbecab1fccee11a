-- uses: stage_stock_movements
WITH entries AS (
    SELECT whs AS location, ean, business_date, qty FROM stage_stock_movements
    WHERE coalesce(fromloc, '') = ''
    UNION ALL SELECT fromloc, ean, business_date, -qty FROM stage_stock_movements WHERE fromloc <> ''
    UNION ALL SELECT toloc, ean, business_date, qty FROM stage_stock_movements
    WHERE fromloc <> '' AND toloc IS NOT NULL
)
SELECT location, ean, business_date, CAST(sum(greatest(qty, 0)) AS BIGINT) AS qty_in,
       CAST(sum(greatest(-qty, 0)) AS BIGINT) AS qty_out,
       CAST(sum(sum(qty)) OVER (PARTITION BY location, ean ORDER BY business_date) AS BIGINT) AS running_change
FROM entries GROUP BY location, ean, business_date
