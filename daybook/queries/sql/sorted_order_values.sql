-- The values whose quantiles are estimated.
SELECT period, list(order_value ORDER BY order_value) AS order_values
FROM (SELECT unnest([strftime(business_date, '%Y-%m'), 'all']) AS period,
             coalesce(sum(ext), 0) AS order_value
      FROM order_feed WHERE ordnum IS NOT NULL GROUP BY business_date, ordnum)
GROUP BY period
