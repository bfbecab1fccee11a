-- uses: stock_shortfall_export, transfer_export
WITH short AS (
    SELECT business_date, isbn, -min(total_qty_ing) AS short_qty
    FROM stock_shortfall_export GROUP BY business_date, isbn
), sent AS (
    SELECT s.*, t.business_date AS sent_on, t.qty,
           sum(t.qty) OVER (PARTITION BY s.business_date, s.isbn ORDER BY t.business_date) AS so_far
    FROM short s
    LEFT JOIN (SELECT * FROM transfer_export WHERE fromloc = 'IPS' AND toloc = 'ING') t
           ON CAST(t.ean AS VARCHAR) = ltrim(s.isbn, '0')
          AND t.business_date BETWEEN s.business_date AND s.business_date + 7
)
SELECT business_date, isbn, short_qty, CAST(coalesce(sum(qty), 0) AS BIGINT) AS transferred_qty,
       min(sent_on) FILTER (so_far >= short_qty) AS covered_on
FROM sent GROUP BY business_date, isbn, short_qty
