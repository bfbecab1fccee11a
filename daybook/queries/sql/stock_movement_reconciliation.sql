-- uses: counted_stock
WITH levels AS (
    SELECT san, isbn, business_date, lag(business_date) OVER listings AS previous_date,
           CAST(lag(sum(qty)) OVER listings AS BIGINT) AS opening_qty, CAST(sum(qty) AS BIGINT) AS closing_qty
    FROM counted_stock WHERE san IS NOT NULL AND isbn IS NOT NULL
    GROUP BY san, isbn, business_date
    WINDOW listings AS (PARTITION BY san, isbn ORDER BY business_date)
), compared AS (
    SELECT l.*, (SELECT CAST(coalesce(sum(m.qty), 0) AS BIGINT) FROM movement_feed m
                 WHERE m.whs = l.san AND CAST(m.ean AS VARCHAR) = ltrim(l.isbn, '0')
                   AND m.business_date > l.previous_date AND m.business_date <= l.business_date) AS moved_qty
    FROM levels l
)
SELECT *, closing_qty - opening_qty - moved_qty AS unexplained_qty FROM compared WHERE unexplained_qty <> 0
