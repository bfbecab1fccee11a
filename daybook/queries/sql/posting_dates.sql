-- Every order line with its posting date, where that can be read.
SELECT *, CASE WHEN year(parsed) > 0 THEN parsed END AS posted_on
FROM (
    SELECT *, CAST(CASE
        WHEN regexp_full_match(head, '\d\d?/\d\d?/\d{4}') THEN try_strptime(head, '%m/%d/%Y')
        WHEN regexp_full_match(head, '\d{4}-\d\d-\d\d') THEN try_strptime(head, '%Y-%m-%d')
        WHEN regexp_full_match(head, '\d{8}') THEN try_strptime(head, '%Y%m%d')
        WHEN regexp_full_match(head, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(left(head, -2) || '20' || right(head, 2), '%m/%d/%Y')
        END AS DATE) AS parsed
    FROM (SELECT *, split_part(pdate, ' ', 1) AS head FROM order_feed)
)
