SELECT o.row_pos, o.billto, o.lookup_account,
       CASE WHEN x.billto IS NULL THEN o.lookup_account ELSE x.ssacct END AS customer,
       CASE WHEN x.billto IS NOT NULL THEN 'X' END AS crossref
FROM (SELECT *, CASE WHEN billto = '000808073' THEN shipto ELSE billto END AS lookup_account
      FROM order_feed) o
LEFT JOIN (SELECT billto, max(ssacct) AS ssacct FROM account_crossref GROUP BY billto) x
       ON x.billto = o.lookup_account
