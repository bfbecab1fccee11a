-- uses: classify_order_lines, number_order_lines
WITH lines AS (
    SELECT n.*, c.doc_type, c.ext FROM number_order_lines n LEFT JOIN classify_order_lines c USING (row_pos)
)
SELECT business_date, order_id, l.doc_type, l.ordnum, count(*) AS line_count,
       min(l.line_num) AS first_line_num, coalesce(sum(l.ext), 0) AS ext_total,
       coalesce(head.doc_type, 'dropped') AS first_line_fate
FROM lines l JOIN lines head USING (business_date, order_id)
WHERE l.doc_type IS NOT NULL AND head.line_num = 1
GROUP BY business_date, order_id, l.doc_type, l.ordnum, head.doc_type
HAVING min(l.line_num) > 1
