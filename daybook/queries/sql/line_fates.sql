-- Every order line with its settled values, and the rule that drops it or the class it is given.
WITH settled AS (
    SELECT * REPLACE (
        CASE WHEN price = 0 OR ext < 0
                  OR rettyp IN ('20', '50', '2001', '2002', '2008', '2009', '2018', '2020', '2501',
                                '2509', '3501', '3508', '3509', '3520')
             THEN 'Return' ELSE otype END AS otype,
        abs(price) AS price,
        CAST(CASE WHEN ext = 0 THEN 100 ELSE discount END AS DECIMAL(19, 4)) AS discount)
    FROM order_feed
)
SELECT *,
       CASE WHEN rettyp IN ('20', '50', '2001', '2002', '2008', '2009', '2020', '2501', '2509',
                            '3501', '3509', '3520') THEN 'DAMAGE'
            WHEN ingwhs = 'HH' THEN 'IPS'
            ELSE 'ING' END AS whs,
       CASE WHEN qty = 0 THEN 'zero_qty'
            WHEN isbn IN ('0', '') THEN 'no_isbn'
            WHEN billto IN ('000799074', '000647955') THEN 'excluded_account'
            WHEN isbn LIKE '97814629%' THEN 'excluded_isbn'
            WHEN left(otypesra, 1) IN ('S', 'R') THEN 'adjustment'
            WHEN discount = 100 THEN 'RV'
            WHEN otype = 'Return' THEN 'CR'
            ELSE 'SL' END AS fate
FROM settled
