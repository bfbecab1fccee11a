-- uses: classify_order_lines
SELECT business_date, isbn, CAST(sum(qty) AS BIGINT) AS ips_qty
FROM classify_order_lines
WHERE doc_type = 'SL' AND whs = 'ING' AND isbn IS NOT NULL
GROUP BY business_date, isbn
