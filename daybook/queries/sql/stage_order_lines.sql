-- uses: classify_order_lines, number_order_lines, remap_billing_accounts, posting_dates
SELECT row_pos, c.business_date, n.order_id, n.line_num, c.doc_type, n.ordnum || 'I' AS ordnum,
       c.otype, p.ponumber, r.customer, r.crossref, c.isbn, c.qty, c.ext, c.price, c.discount, c.whs,
       n.ordnum || 'I' AS rep_inv, c.qty AS repqty, 'REVIEW' AS review, 'FALSE' AS post, p.posted_on,
       CASE c.doc_type WHEN 'RV' THEN 'TRANSFILEREV_' WHEN 'SL' THEN 'TRANSFILE_' END
           || strftime(p.posted_on, '%m%d%y') AS traninfo
FROM classify_order_lines c
JOIN number_order_lines n USING (row_pos)
JOIN remap_billing_accounts r USING (row_pos)
JOIN posting_dates p USING (row_pos)
