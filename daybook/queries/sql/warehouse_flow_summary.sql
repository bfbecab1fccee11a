-- uses: stage_stock_movements
SELECT CAST(date_trunc('week', business_date) AS DATE) AS week_start, fromloc,
       coalesce(toloc, 'UNROUTED') AS toloc, count(*) AS movement_count, CAST(sum(qty) AS BIGINT) AS units,
       count(DISTINCT ean) AS item_count, fromloc LIKE 'I%' AS exported
FROM stage_stock_movements WHERE fromloc <> ''
GROUP BY week_start, fromloc, toloc
