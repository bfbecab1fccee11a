-- uses: stage_stock_movements
SELECT row_pos, business_date, linenum, ean, fromloc, toloc, qty, ponum, qtyreq
FROM stage_stock_movements
WHERE fromloc LIKE 'I%'
