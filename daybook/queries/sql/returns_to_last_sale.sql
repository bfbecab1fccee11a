-- uses: line_fates
SELECT row_pos, business_date, billto, isbn, abs(qty) AS returned_units, sale.row_pos AS sale_row_pos,
       sale.qty AS sale_qty, CAST(business_date - sale.business_date AS INTEGER) AS days_held,
       CAST(sale.discount - discount AS DECIMAL(38, 4)) AS discount_gap
FROM (SELECT *, last_value(CASE WHEN fate = 'SL' AND billto IS NOT NULL AND isbn IS NOT NULL
                                THEN struct_pack(row_pos, business_date, qty, discount) END IGNORE NULLS)
                    OVER (PARTITION BY billto, isbn ORDER BY business_date, row_pos) AS sale
      FROM line_fates)
WHERE fate = 'CR'
