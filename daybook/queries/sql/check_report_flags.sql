-- uses: report_totals, flagged_reports
WITH known AS (
    SELECT unnest(['INV_ADJ_CC_IPS', 'INV_ADJ_CC_ING', 'INV_ADJ_OH_IPS', 'INV_ADJ_OH_ING', 'INV_RR',
                   'INV_TI', 'ADJ_S_R']) AS report_name
), listed AS (
    SELECT * FROM known UNION SELECT * FROM flagged_reports
    UNION SELECT '' WHERE NOT EXISTS (SELECT * FROM flagged_reports)
), loaded AS (
    SELECT business_date FROM order_feed UNION SELECT business_date FROM movement_feed
), judged AS (
    SELECT business_date, report_name, coalesce(t.row_count, 0) AS row_count,
           CASE WHEN report_name = '' THEN 'none_flagged'
                WHEN report_name NOT IN (SELECT * FROM known) THEN 'unknown'
                WHEN report_name IN (SELECT * FROM flagged_reports)
                    THEN CASE WHEN t.row_count > 0 THEN 'ok' ELSE 'flagged_empty' END
                WHEN t.row_count > 0 THEN 'unflagged_rows'
                ELSE 'unflagged_empty' END AS status
    FROM (SELECT * FROM loaded, listed) LEFT JOIN report_totals t USING (business_date, report_name)
)
SELECT *, status IN ('flagged_empty', 'none_flagged') AS is_error FROM judged
