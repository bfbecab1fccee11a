-- uses: upload_values
WITH sales AS (
    SELECT * FROM upload_values WHERE otype <> 'Return' AND discount <> 100
), credits AS (
    SELECT * FROM upload_values WHERE otype = 'Return' AND doc_type <> 'RV'
), sheet_rows AS (
    SELECT *, 'Orders' AS sheet,
           [orduniq, ordnumber, customer, ponumber, orddate, desc_text, comment_text, postinv] AS cells
    FROM sales WHERE line_num = 1
    UNION ALL
    SELECT *, 'Order_Details', [orduniq, linenum, item, whs, qty_text, priuntprc, discper, qty_text]
    FROM sales
    UNION ALL
    SELECT *, 'Credit_Debit_Notes', [orduniq, ordnumber, customer, ponumber, orddate]
    FROM credits WHERE line_num = 1
    UNION ALL
    SELECT *, 'Credit_Debit_Details', [orduniq, linenum, item, 'DAMAGE', qty_text, priuntprc, discper]
    FROM credits
)
SELECT business_date, sheet,
       row_number() OVER (PARTITION BY business_date, sheet ORDER BY order_id, line_num) AS sheet_row,
       row_pos, array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text
FROM sheet_rows
