-- uses: warehouse_demand
SELECT business_date, isbn, ingoh - ips_qty AS total_qty_ing
FROM warehouse_demand JOIN on_hand USING (isbn)
WHERE ingoh < ips_qty
