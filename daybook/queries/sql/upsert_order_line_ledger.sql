SELECT linekey, row_pos, ordnum, billto, isbn, qty, ext, min(business_date) OVER versions AS first_seen,
       max(business_date) OVER versions AS last_seen, count(*) OVER versions AS deliveries,
       count(DISTINCT qty) OVER versions > 1 AS corrected
FROM order_feed
WHERE linekey IS NOT NULL
WINDOW versions AS (PARTITION BY linekey)
QUALIFY row_number() OVER (PARTITION BY linekey ORDER BY business_date DESC, row_pos DESC) = 1
