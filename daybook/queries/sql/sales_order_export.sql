-- uses: upload_values
SELECT 'Orders' AS sheet, row_pos, business_date, orduniq, ordnumber, customer, ponumber, orddate,
       desc_text, comment_text, postinv
FROM upload_values WHERE doc_type = 'SL' AND line_num = 1
UNION ALL BY NAME
SELECT 'Order_Details' AS sheet, row_pos, business_date, orduniq, linenum, item, whs AS location,
       qty_text AS qtyordered, priuntprc, discper, qty_text AS qtyshipped
FROM upload_values WHERE doc_type = 'SL'
