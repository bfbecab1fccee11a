-- uses: unknown_items
WITH catalogue AS (
    SELECT trim(itemno, ' ') AS suggested_code, max(item_desc) AS title,
           nullif(ltrim(translate(suggested_code, '- ', ''), '0'), '') AS bare,
           CASE WHEN regexp_full_match(bare, '[0-9]{1,13}') THEN lpad(bare, 13, '0') END AS digits
    FROM item_master GROUP BY suggested_code
), candidates AS (
    SELECT item_code, suggested_code, title,
           CASE WHEN bare = ltrim(translate(item_code, '- ', ''), '0') THEN 'spelling'
                WHEN check_digit_ok OR NOT regexp_full_match(item_code, '[0-9]{13}') THEN NULL
                WHEN hamming(item_code, digits) = 1 THEN 'wrong_digit'
                WHEN hamming(item_code, digits) > 2 THEN NULL
                WHEN damerau_levenshtein(item_code, digits) = 1 THEN 'swapped_digits' END AS slip,
           order_lines + movement_lines + stock_lines AS line_count
    FROM unknown_items, catalogue
    WHERE slip IS NOT NULL
), weighed AS (
    SELECT *, EXISTS (FROM order_feed o WHERE trim(o.isbn, ' ') = c.item_code
                      AND lower(trim(o.title, ' ')) = lower(trim(c.title, ' '))) AS title_agrees
    FROM candidates c
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY item_code ORDER BY title_agrees DESC, slip != 'spelling') AS tier
    FROM weighed
)
SELECT item_code,
       (row_number() OVER (PARTITION BY item_code ORDER BY tier, suggested_code))::INT AS suggestion_rank,
       suggested_code, title, slip, title_agrees,
       count_if(tier = 1) OVER (PARTITION BY item_code) > 1 AS is_ambiguous, line_count
FROM ranked
