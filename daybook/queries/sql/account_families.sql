WITH RECURSIVE pairs(a, b) AS (
    SELECT billto, shipto FROM order_feed UNION SELECT shipto, billto FROM order_feed
    UNION SELECT billto, ssacct FROM account_crossref UNION SELECT ssacct, billto FROM account_crossref
), links AS (
    SELECT * FROM pairs WHERE a <> '000808073' AND b <> '000808073'
), reach(origin, account) AS (
    SELECT a, a FROM pairs WHERE a IS NOT NULL AND a NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reach JOIN links ON a = account WHERE b > origin
), members AS (
    SELECT account, min(origin) AS family_id FROM reach GROUP BY account
)
SELECT account, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       coalesce(sum(billed) OVER (PARTITION BY family_id), 0) AS family_amount
FROM members
LEFT JOIN (SELECT billto AS account, sum(ext) AS billed FROM order_feed GROUP BY billto) USING (account)
