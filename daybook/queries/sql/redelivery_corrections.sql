-- uses: read_order_files
WITH versions AS (
    SELECT * EXCLUDE (file_id), 1 AS sign FROM read_order_files
    WHERE business_date IN (SELECT business_date FROM order_feed)
    UNION ALL
    SELECT *, -1 FROM order_feed
    WHERE business_date IN (SELECT business_date FROM catalog_feed_files WHERE feed = 'orders')
), posted AS (
    SELECT *, CASE WHEN billto = '000808073' THEN shipto ELSE billto END AS account,
           rettyp IN ('20', '50', '2001', '2002', '2008', '2009', '2020', '2501', '2509', '3501',
                      '3509', '3520') AS damaged
    FROM versions
    WHERE (qty = 0 OR isbn IN ('0', '') OR isbn LIKE '97814629%' OR left(otypesra, 1) IN ('S', 'R')
           OR billto IN ('000799074', '000647955')) IS NOT TRUE
)
SELECT business_date,
       CASE WHEN ext = 0 OR discount = 100 THEN 'RV'
            WHEN otype = 'Return' OR price = 0 OR ext < 0 OR damaged OR rettyp IN ('2018', '3508')
                THEN 'CR'
            ELSE 'SL' END AS doc_type,
       CASE WHEN mapped IS NULL THEN account ELSE target END AS customer, isbn,
       CASE WHEN damaged THEN 'DAMAGE' WHEN ingwhs = 'HH' THEN 'IPS' ELSE 'ING' END AS whs,
       CAST(sum(sign * qty) AS BIGINT) AS qty_change, coalesce(sum(sign * ext), 0) AS ext_change
FROM posted
LEFT JOIN (SELECT billto AS mapped, max(ssacct) AS target FROM account_crossref GROUP BY billto)
       ON mapped = account
GROUP BY business_date, doc_type, customer, isbn, whs
HAVING qty_change <> 0 OR ext_change <> 0
