-- Every order line with its place among the lines that equal it in all 22 fields.
SELECT *, row_number() OVER copies AS copy_no, first_value(row_pos) OVER copies AS first_row_pos,
       CAST(business_date - first_value(business_date) OVER copies AS INTEGER) AS days_apart
FROM order_feed
WINDOW copies AS (
    PARTITION BY ordnum, otype, otypesra, ponumber, billto, billtoname, bcntry, shipto, shipname, isbn,
                 title, client, qty, ext, price, discount, currenttyp, rettyp, linekey, ingwhs, st_name, pdate
    ORDER BY business_date, row_pos)
