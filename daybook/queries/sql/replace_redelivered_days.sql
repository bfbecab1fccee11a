-- uses: read_order_files
SELECT 'landed' AS origin, row_pos, business_date, ordnum, billto, isbn, qty, ext FROM read_order_files
UNION ALL
SELECT 'history', row_pos, business_date, ordnum, billto, isbn, qty, ext FROM order_feed
WHERE business_date NOT IN (SELECT business_date FROM catalog_feed_files WHERE feed = 'orders')
