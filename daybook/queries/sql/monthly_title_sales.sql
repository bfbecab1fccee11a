-- uses: classify_order_lines
WITH figures AS (
    SELECT CAST(date_trunc('month', business_date) AS DATE) AS month_start, isbn,
           CAST(sum(CASE WHEN doc_type = 'SL' THEN qty ELSE 0 END) AS BIGINT) AS sold_units,
           CAST(sum(CASE WHEN doc_type = 'CR' THEN abs(qty) ELSE 0 END) AS BIGINT) AS returned_units,
           CAST(sum(CASE WHEN doc_type = 'RV' THEN qty ELSE 0 END) AS BIGINT) AS review_units,
           coalesce(sum(ext), 0) AS net_amount
    FROM classify_order_lines WHERE isbn IS NOT NULL GROUP BY month_start, isbn
)
SELECT month_start, isbn,
       (SELECT max(item_desc) FROM item_master WHERE trim(itemno, ' ') = trim(isbn, ' ')) AS title,
       sold_units, returned_units, review_units, net_amount,
       CASE WHEN sold_units > 0 THEN returned_units / sold_units END AS return_rate
FROM figures
