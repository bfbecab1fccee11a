-- uses: classify_order_lines
SELECT row_pos, business_date, doc_type AS rerun_class,
       CASE WHEN otype = 'Return' THEN 'CR' WHEN otype <> 'Return' AND discount <> 100 THEN 'SL'
            ELSE 'none' END AS nightly_class,
       CASE WHEN doc_type = 'SL' THEN 'lost' ELSE 'posted_twice' END AS effect, isbn, qty, ext
FROM classify_order_lines
WHERE rerun_class <> nightly_class AND NOT (rerun_class = 'RV' AND nightly_class = 'none')
