-- The exact columns of the demand forecast.
SELECT isbn, coalesce(sum(qty) FILTER (age BETWEEN 14 AND 27), 0) AS baseline_units,
       coalesce(sum(qty) FILTER (age < 14), 0) AS actual_units
FROM (SELECT *, max(business_date) OVER () - business_date AS age FROM order_feed)
WHERE qty > 0 AND ext > 0 AND isbn IS NOT NULL
GROUP BY isbn HAVING max(age) >= 14
