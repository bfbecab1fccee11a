-- uses: line_fates
SELECT row_pos, business_date, fate AS doc_type, otype, isbn, qty, ext, price, discount, whs
FROM line_fates
WHERE fate IN ('SL', 'CR', 'RV')
