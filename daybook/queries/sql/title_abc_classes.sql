-- uses: classify_order_lines
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sales_amount) OVER best_first AS so_far,
           sum(sales_amount) OVER () AS overall
    FROM (SELECT isbn, sum(ext) AS sales_amount FROM classify_order_lines
          WHERE doc_type = 'SL' AND isbn IS NOT NULL GROUP BY isbn HAVING sum(ext) > 0)
    WINDOW best_first AS (ORDER BY sales_amount DESC, isbn)
)
SELECT isbn, sales_amount, sales_rank, CAST(so_far AS DOUBLE) / CAST(overall AS DOUBLE) AS cumulative_share,
       CASE WHEN (so_far - sales_amount) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - sales_amount) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
