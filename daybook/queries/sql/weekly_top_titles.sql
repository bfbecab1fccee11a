-- uses: line_fates
WITH ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start, client ORDER BY units DESC, isbn)
                   AS INTEGER) AS sales_rank
    FROM (SELECT CAST(date_trunc('week', business_date) AS DATE) AS week_start, client, isbn,
                 CAST(sum(qty) AS BIGINT) AS units
          FROM line_fates WHERE fate = 'SL' AND isbn IS NOT NULL AND client IS NOT NULL
          GROUP BY week_start, client, isbn HAVING sum(qty) > 0)
)
SELECT r.week_start, r.client, r.sales_rank, r.isbn, r.units, p.sales_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.week_start = r.week_start - 7 AND p.client = r.client AND p.isbn = r.isbn
WHERE r.sales_rank <= 10
