-- uses: output_rows
WITH complete AS (
    SELECT business_date FROM order_feed
    INTERSECT SELECT business_date FROM movement_feed
    INTERSECT SELECT business_date FROM stock_feed
), outputs(output_name, column_count) AS (
    VALUES ('Transfer.csv', 7), ('Transfer', 7), ('RV_Header', 8), ('RV_Detail', 9),
           ('Credit_Debit_Notes', 5), ('Credit_Debit_Detail', 7), ('Orders', 8), ('Order_Details', 8),
           ('ING_Transfers.csv', 2), ('LOCKEDT.TXT', 8), ('INPRO.TXT', 13)
)
SELECT business_date, output_name, column_count, count(qty) AS row_count,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty_total
FROM (SELECT * FROM complete, outputs) LEFT JOIN output_rows USING (business_date, output_name)
GROUP BY business_date, output_name, column_count
