-- uses: stage_order_lines, transfer_export, stock_shortfall_export
-- uses: locked_stock_extract, in_process_stock_extract
-- One row per data row of a rerun's outputs; nightly is false where the nightly export omits it.
WITH lines AS (
    SELECT *, doc_type <> 'SL' OR (otype IS NOT NULL AND discount IS NOT NULL) AS nightly
    FROM stage_order_lines
)
SELECT business_date, qty, nightly,
       CASE doc_type WHEN 'SL' THEN 'Order_Details' WHEN 'CR' THEN 'Credit_Debit_Detail'
                     ELSE 'RV_Detail' END AS output_name
FROM lines
UNION ALL
SELECT business_date, 0, nightly,
       CASE doc_type WHEN 'SL' THEN 'Orders' WHEN 'CR' THEN 'Credit_Debit_Notes' ELSE 'RV_Header' END
FROM lines WHERE line_num = 1
UNION ALL SELECT business_date, qty, true, 'Transfer.csv' FROM transfer_export
UNION ALL SELECT business_date, qty, true, 'Transfer' FROM transfer_export
UNION ALL SELECT business_date, total_qty_ing, true, 'ING_Transfers.csv' FROM stock_shortfall_export
UNION ALL SELECT business_date, qty, true, 'LOCKEDT.TXT' FROM locked_stock_extract
UNION ALL SELECT business_date, qty, true, 'INPRO.TXT' FROM in_process_stock_extract
