-- uses: line_fates, remap_billing_accounts
SELECT CASE WHEN grouping(month_start) = 1 THEN 'all' WHEN grouping(bcntry) = 1 THEN 'month'
            WHEN grouping(customer) = 1 THEN 'country' ELSE 'customer' END AS total_level,
       month_start, bcntry, customer, count(DISTINCT (business_date, ordnum)) AS order_count,
       coalesce(sum(ext) FILTER (fate = 'SL'), 0) AS sales_amount,
       coalesce(sum(ext) FILTER (fate = 'CR'), 0) AS credit_amount, coalesce(sum(ext), 0) AS net_amount
FROM (SELECT l.*, r.customer, CAST(date_trunc('month', l.business_date) AS DATE) AS month_start
      FROM line_fates l JOIN remap_billing_accounts r USING (row_pos)
      WHERE l.fate IN ('SL', 'CR'))
GROUP BY ROLLUP (month_start, bcntry, customer)
HAVING count(*) > 0
