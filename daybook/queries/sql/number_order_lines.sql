SELECT row_pos, business_date, ordnum,
       row_number() OVER (PARTITION BY business_date, ordnum ORDER BY row_pos) AS line_num,
       6299 + dense_rank() OVER (PARTITION BY business_date ORDER BY order_start) AS order_id
FROM (SELECT *, min(row_pos) OVER (PARTITION BY business_date, ordnum) AS order_start FROM order_feed)
