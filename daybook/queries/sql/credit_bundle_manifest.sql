-- uses: credit_note_export
WITH optional(headers) AS (
    VALUES ('OPTFIELD,VALUE,TYPE,LENGTH,DECIMALS,ALLOWNULL,VALIDATE,SWSET,VALINDEX,VALIFTEXT,'
            || 'VALIFMONEY,VALIFNUM,VALIFLONG,VALIFBOOL,VALIFDATE,VALIFTIME,FDESC,VDESC')
), layout(sheet_position, sheet, filled_from, header_line) AS (
    VALUES (1, 'Credit_Debit_Notes', 'Credit_Debit_Notes', 'CRDUNIQ,ORDNUMBER,CUSTOMER,PONUMBER,ORDDATE'),
           (2, 'Credit_Debit_Details', 'Credit_Debit_Detail',
            'CRDUNIQ,LINENUM,ITEM,LOCATION,QTYRETURN,PRIUNTPRC,DISCPER'),
           (3, 'Credit_Debit_Detail_Serial_Nos', NULL, 'CRDUNIQ,LINENUM,SERIALNUMF,DETAILNUM,COST,QTY'),
           (4, 'Credit_Debit_Detail_Lot_Numbers', NULL,
            'CRDUNIQ,LINENUM,LOTNUMF,DETAILNUM,EXPIRYDATE,STKQTY,QTY,INVSTKQTY,COST'),
           (5, 'Crd_Dbn_Comments_Instructions', NULL, 'CRDUNIQ,UNIQUIFIER,DETAILNUM,COINTYPE,COIN'),
           (6, 'Credit_Debit_Note_Opt_Fields', NULL, 'CRDUNIQ,' || (SELECT headers FROM optional)),
           (7, 'Credit_Debit_Detail_Opt_Fields', NULL, 'CRDUNIQ,LINENUM,' || (SELECT headers FROM optional))
)
SELECT d.business_date, l.sheet, l.sheet_position, l.header_line,
       CAST(len(string_split(l.header_line, ',')) AS INTEGER) AS column_count,
       (SELECT count(*) FROM credit_note_export c
        WHERE c.business_date = d.business_date AND c.sheet = l.filled_from) AS row_count
FROM (SELECT DISTINCT business_date FROM order_feed) d, layout l
