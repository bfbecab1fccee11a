-- uses: titled_movements
SELECT 'INV_ADJ_CC_' || whs AS report_name, business_date, row_pos, acttype AS reasoncode, whs, ean,
       title, qty
FROM titled_movements WHERE acttype = 'CC' AND whs <> 'DAMAGE'
