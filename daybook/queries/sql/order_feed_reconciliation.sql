-- uses: line_fates
SELECT business_date, fate, count(*) AS line_count, CAST(sum(qty) AS BIGINT) AS qty_total,
       coalesce(sum(ext), 0) AS ext_total
FROM line_fates GROUP BY business_date, fate
