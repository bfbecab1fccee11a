-- What the reach sketches estimate.
SELECT isbn, period, count(*) AS line_count, count(DISTINCT shipto) AS reach
FROM (SELECT isbn, shipto, unnest([strftime(business_date, '%Y-%m'), 'all']) AS period
      FROM order_feed WHERE qty > 0 AND isbn IS NOT NULL AND shipto IS NOT NULL)
GROUP BY isbn, period
