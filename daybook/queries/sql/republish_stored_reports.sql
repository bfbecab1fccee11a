-- uses: accepted_days, read_order_files AS order_feed, read_movement_files AS movement_feed
-- uses: flagged_reports, cycle_count_reports, on_hand_adjustment_reports, rr_activity_report
-- uses: ti_activity_report, order_adjustment_report
WITH listed AS (
    SELECT * RENAME (reasoncode AS acttype, ean AS item) FROM cycle_count_reports
    UNION ALL BY NAME
    SELECT * RENAME (reasoncode AS acttype, ean AS item) FROM on_hand_adjustment_reports
    UNION ALL BY NAME
    SELECT * RENAME (reasoncode AS acttype, isbn AS item), 'INV_RR' AS report_name
    FROM rr_activity_report
    UNION ALL BY NAME
    SELECT * RENAME (ean AS item), 'INV_TI' AS report_name FROM ti_activity_report
    UNION ALL BY NAME
    SELECT * RENAME (isbn AS item), 'ADJ_S_R' AS report_name FROM order_adjustment_report
)
SELECT business_date, report_name, acttype, whs, item, nullif(title, '') AS title, qty, ordnum,
       otype, ponumber, otypesra, billto, billtoname, price, ext, discount
FROM listed SEMI JOIN accepted_days USING (business_date) SEMI JOIN flagged_reports USING (report_name)
