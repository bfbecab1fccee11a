SELECT business_date, row_pos, rpad(isbn, 24, ' ') AS isbn, item_desc AS title, ordnum, otype, ponumber,
       otypesra, billto, billtoname, qty, price, CAST(round(ext, 2) AS DECIMAL(19, 2)) AS ext, discount
FROM order_feed JOIN item_master ON rtrim(itemno, ' ') = rtrim(isbn, ' ')
WHERE left(otypesra, 1) IN ('S', 'R')
