-- uses: line_fates, lowest_on_hand
SELECT row_pos, business_date, ordnum, billto, isbn, qty,
       least(so_far, stock) - least(so_far - qty, stock) AS filled_qty, qty - filled_qty AS unfilled_qty
FROM (SELECT *, greatest(ingoh, 0) AS stock,
             CAST(sum(qty) OVER (PARTITION BY business_date, isbn ORDER BY row_pos) AS BIGINT) AS so_far
      FROM line_fates JOIN lowest_on_hand USING (isbn)
      WHERE fate = 'SL' AND whs = 'ING' AND qty > 0)
WHERE so_far > stock
