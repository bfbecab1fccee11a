-- uses: report_totals, flagged_reports
SELECT business_date, report_name,
       CASE report_name
           WHEN 'INV_RR' THEN 'REASONCODE,WHS,ISBN,TITLE,QTY'
           WHEN 'INV_TI' THEN 'WHS,EAN,TITLE,QTY,ACTTYPE'
           WHEN 'ADJ_S_R' THEN 'ISBN,TITLE,Ordnum,Otype,Ponumber,Otypesra,Billto,Billtoname,QTY,Price,Ext,Discount'
           ELSE 'REASONCODE,WHS,EAN,TITLE,QTY' END AS header_line,
       row_count, qty_total
FROM report_totals JOIN flagged_reports USING (report_name)
