-- uses: titled_movements
SELECT business_date, row_pos, whs, ean, title, qty, acttype FROM titled_movements WHERE acttype = 'TI'
