-- uses: upload_values
SELECT 'Credit_Debit_Notes' AS sheet, row_pos, business_date, orduniq AS crduniq, ordnumber, customer,
       ponumber, orddate
FROM upload_values WHERE doc_type = 'CR' AND line_num = 1
UNION ALL BY NAME
SELECT 'Credit_Debit_Detail' AS sheet, row_pos, business_date, orduniq AS crduniq, linenum, item,
       'DAMAGE' AS location, qty_text AS qtyreturn, priuntprc, discper
FROM upload_values WHERE doc_type = 'CR'
