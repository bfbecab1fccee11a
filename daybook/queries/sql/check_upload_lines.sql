-- uses: stage_order_lines
WITH tested AS (
    SELECT business_date, row_pos, doc_type, order_id, line_num,
           line_num = 1 AND coalesce(trim(customer, ' '), '') = '' AS blank_customer,
           line_num = 1 AND ordnum IS NULL AS blank_order_number,
           line_num = 1 AND EXISTS (
               SELECT * FROM stage_order_lines e
               WHERE e.line_num = 1 AND e.ordnum = l.ordnum AND e.doc_type = l.doc_type
                 AND e.business_date < l.business_date) AS reused_order_number,
           line_num = 1 AND posted_on IS NULL AS unreadable_date,
           NOT EXISTS (SELECT * FROM item_master WHERE trim(itemno, ' ') = rtrim(l.isbn, ' '))
               AS unknown_item,
           price IS NULL AS blank_price
    FROM stage_order_lines l
)
SELECT business_date, row_pos, doc_type, order_id, line_num, problem
FROM tested UNPIVOT (failed FOR problem IN (blank_customer, blank_order_number, reused_order_number,
                                            unreadable_date, unknown_item, blank_price))
WHERE failed
