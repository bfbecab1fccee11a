-- uses: cycle_count_reports, on_hand_adjustment_reports, rr_activity_report
-- uses: ti_activity_report, order_adjustment_report
-- Rows and copies of every report on every day on which it has rows.
SELECT business_date, report_name, count(*) AS row_count, CAST(sum(qty) AS BIGINT) AS qty_total
FROM (SELECT business_date, report_name, qty FROM cycle_count_reports
      UNION ALL SELECT business_date, report_name, qty FROM on_hand_adjustment_reports
      UNION ALL SELECT business_date, 'INV_RR', qty FROM rr_activity_report
      UNION ALL SELECT business_date, 'INV_TI', qty FROM ti_activity_report
      UNION ALL SELECT business_date, 'ADJ_S_R', qty FROM order_adjustment_report)
GROUP BY business_date, report_name
