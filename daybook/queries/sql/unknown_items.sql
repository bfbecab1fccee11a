WITH mentions AS (
    SELECT trim(isbn, ' ') AS item_code, business_date, 'orders' AS feed FROM order_feed
    UNION ALL SELECT CAST(ean AS VARCHAR), business_date, 'movements' FROM movement_feed
    UNION ALL SELECT trim(isbn, ' '), business_date, 'stock' FROM stock_feed
)
SELECT item_code, count(*) FILTER (feed = 'orders') AS order_lines,
       count(*) FILTER (feed = 'movements') AS movement_lines,
       count(*) FILTER (feed = 'stock') AS stock_lines,
       min(business_date) AS first_seen, max(business_date) AS last_seen,
       regexp_full_match(item_code, '[0-9]{13}') AND list_sum(
           [(ascii(item_code[place]) - 48) * CASE WHEN place % 2 = 0 THEN 3 ELSE 1 END
            FOR place IN range(1, 14)]) % 10 = 0 AS check_digit_ok
FROM mentions ANTI JOIN item_master ON trim(itemno, ' ') = item_code
WHERE item_code NOT IN ('', '0')
GROUP BY item_code
