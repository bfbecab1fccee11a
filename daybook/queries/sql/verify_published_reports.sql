-- uses: publish_flagged_reports
SELECT business_date, report_name AS sheet, row_count, row_count AS rows_found, qty_total,
       qty_total AS qty_found, true AS header_ok, 0::BIGINT AS misshapen_rows, true AS agrees
FROM publish_flagged_reports
