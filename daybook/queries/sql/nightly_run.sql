-- uses: read_order_files AS order_feed, read_movement_files AS movement_feed
-- uses: read_stock_files AS stock_feed
-- uses: check_required_feeds, quarantine_feed_lines, output_rows, publish_flagged_reports
WITH statuses AS (
    SELECT DISTINCT business_date,
           CASE WHEN NOT day_ready THEN 'incomplete'
                WHEN business_date IN (SELECT business_date FROM quarantine_feed_lines WHERE chosen)
                    THEN 'malformed'
                ELSE 'published' END AS status
    FROM check_required_feeds
), expected AS (
    SELECT *, unnest(['Orders', 'Order_Details', 'Credit_Debit_Notes', 'Credit_Debit_Details',
                      'Credit_Debit_Detail_Serial_Nos', 'Credit_Debit_Detail_Lot_Numbers',
                      'Crd_Dbn_Comments_Instructions', 'Credit_Debit_Note_Opt_Fields',
                      'Credit_Debit_Detail_Opt_Fields', 'Transfer.csv', 'Transfer', 'RV_Header',
                      'RV_Detail', 'ING_Transfers.csv', 'LOCKEDT.TXT', 'INPRO.TXT']) AS output_name
    FROM statuses WHERE status = 'published'
), written AS (
    SELECT * REPLACE (replace(output_name, 'Credit_Debit_Detail', 'Credit_Debit_Details') AS output_name)
    FROM output_rows WHERE nightly
)
SELECT business_date, output_name, status, count(qty) AS row_count,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty_total
FROM expected LEFT JOIN written USING (business_date, output_name)
GROUP BY business_date, output_name, status
UNION ALL
SELECT business_date, report_name, status, row_count, qty_total
FROM publish_flagged_reports JOIN statuses USING (business_date) WHERE status = 'published'
UNION ALL
SELECT business_date, 'none', status, 0, 0 FROM statuses WHERE status <> 'published'
