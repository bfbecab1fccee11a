-- uses: counted_stock
WITH snapshots AS (
    SELECT business_date, lead(business_date) OVER (ORDER BY business_date) AS next_day
    FROM (SELECT DISTINCT business_date FROM stock_feed)
), marked AS (
    SELECT *, CASE WHEN lag(next_day) OVER listings = business_date AND lag(qty) OVER listings = qty
                   THEN 0 ELSE 1 END AS opens
    FROM counted_stock JOIN snapshots USING (business_date)
    WHERE san IS NOT NULL AND isbn IS NOT NULL AND invcode IS NOT NULL
    WINDOW listings AS (PARTITION BY san, isbn, invcode ORDER BY business_date)
)
SELECT san, isbn, invcode, min(business_date) AS valid_from,
       last(next_day ORDER BY business_date) AS valid_to, qty, count(*) AS snapshot_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY san, isbn, invcode ORDER BY business_date) AS run FROM marked)
GROUP BY san, isbn, invcode, qty, run
