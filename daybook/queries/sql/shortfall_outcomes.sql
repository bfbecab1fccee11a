-- uses: lowest_on_hand, stock_shortfall_export
-- The exact columns of the shortfall risk.
SELECT isbn, ingoh,
       count(DISTINCT business_date) FILTER (business_date <= cutoff) AS earlier_short_days,
       count(*) FILTER (business_date > cutoff) > 0 AS went_short
FROM lowest_on_hand LEFT JOIN stock_shortfall_export USING (isbn),
     (SELECT max(business_date) - 7 AS cutoff FROM order_feed)
GROUP BY isbn, ingoh
