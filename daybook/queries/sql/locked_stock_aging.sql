-- uses: counted_stock
WITH snapshots AS (
    SELECT business_date, lag(business_date) OVER (ORDER BY business_date) AS day_before
    FROM (SELECT DISTINCT business_date FROM stock_feed)
), held AS (
    SELECT *, coalesce(lag(business_date) OVER (PARTITION BY isbn, invcode ORDER BY business_date)
                       <> day_before, true) AS opens
    FROM counted_stock JOIN snapshots USING (business_date)
    WHERE san = '631760X' AND invcode IN ('QH', 'OP') AND isbn IS NOT NULL AND qty > 0
), runs AS (
    SELECT *, max(CASE WHEN opens THEN business_date END)
                  OVER (PARTITION BY isbn, invcode ORDER BY business_date) AS held_since
    FROM held
)
SELECT isbn, invcode, qty, held_since, CAST(business_date - held_since AS INTEGER) AS age_days,
       max(qty) OVER (PARTITION BY isbn, invcode, held_since) AS peak_qty,
       CASE WHEN age_days <= 6 THEN '0-6' WHEN age_days <= 29 THEN '7-29' ELSE '30+' END AS age_band
FROM runs
QUALIFY business_date = (SELECT max(business_date) FROM stock_feed)
