-- uses: titled_movements
SELECT business_date, row_pos, acttype AS reasoncode, whs, ean AS isbn, title, qty
FROM titled_movements WHERE acttype = 'RR'
