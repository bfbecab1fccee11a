-- uses: classify_order_lines, number_order_lines
WITH lines AS (
    SELECT c.business_date, n.order_id, c.doc_type, c.qty, coalesce(c.ext, 0) AS ext,
           round(CAST(c.qty AS DECIMAL(38, 0)) * coalesce(c.price, 0) * (100 - coalesce(c.discount, 0))
                 * 0.01, 2) AS amount
    FROM classify_order_lines c JOIN number_order_lines n USING (row_pos)
)
SELECT business_date, order_id, doc_type, count(*) AS line_count, CAST(sum(qty) AS BIGINT) AS qty_total,
       sum(ext) AS feed_amount, CAST(sum(amount) AS DECIMAL(38, 4)) AS upload_amount,
       upload_amount - feed_amount AS difference,
       count(*) FILTER (abs(amount - ext) > 0.01) AS mismatched_lines
FROM lines GROUP BY business_date, order_id, doc_type
