-- uses: accepted_days, read_order_files, read_movement_files, read_stock_files
WITH orders AS (FROM order_feed UNION ALL BY NAME FROM read_order_files),
movements AS (FROM movement_feed UNION ALL BY NAME FROM read_movement_files),
stock AS (FROM stock_feed UNION ALL BY NAME FROM read_stock_files),
lines (feed, business_date, row_pos, file_id, fields) AS (
    SELECT 'orders', business_date, row_pos, file_id,
           [UNPACK(COLUMNS(* EXCLUDE (business_date, row_pos, file_id))::VARCHAR)] FROM orders
    UNION ALL
    SELECT 'movements', business_date, row_pos, file_id,
           [UNPACK(COLUMNS(* EXCLUDE (business_date, row_pos, file_id))::VARCHAR)] FROM movements
    UNION ALL
    SELECT 'stock', business_date, row_pos, file_id,
           [UNPACK(COLUMNS(* EXCLUDE (business_date, row_pos, file_id))::VARCHAR)] FROM stock
)
SELECT feed, business_date,
       row_number() OVER (PARTITION BY feed, business_date ORDER BY row_pos) AS line_no, file_id,
       array_to_string([coalesce(field, '') FOR field IN fields], '|') AS row_text
FROM lines
WHERE (file_id IS NOT NULL) = (business_date IN (FROM accepted_days))
