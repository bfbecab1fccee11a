WITH listed(field_name, codes) AS (
    VALUES ('acttype', ['SS', 'IM', 'RT', '??', 'HS', 'HD', 'DT', 'TC', 'TD', 'TE', 'TN', 'TH', 'CC', 'OH',
                        'KA', 'KW', 'RR', 'TI']),
           ('rettyp', ['20', '50', '2001', '2002', '2008', '2009', '2018', '2020', '2501', '2509', '3501',
                       '3508', '3509', '3520']),
           ('invcode', ['QH', 'OP'])
), seen AS (
    SELECT field_name, code, count(*) AS line_count, min(business_date) AS first_seen,
           max(business_date) AS last_seen,
           translate(ltrim(trim(code, ' '), '0'), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM (SELECT 'acttype' AS field_name, acttype AS code, business_date FROM movement_feed
          UNION ALL SELECT 'rettyp', rettyp, business_date FROM order_feed
          UNION ALL SELECT 'invcode', invcode, business_date FROM stock_feed)
    GROUP BY field_name, code
)
SELECT seen.* EXCLUDE (tidied), CASE WHEN list_contains(codes, tidied) THEN tidied END AS near_code
FROM seen JOIN listed USING (field_name)
WHERE NOT list_contains(codes, code)
