-- uses: remap_billing_accounts
WITH accounts AS (
    SELECT r.lookup_account AS account, r.customer, count(*) AS line_count,
           coalesce(sum(o.ext), 0) AS ext_total, max(o.business_date) AS last_seen,
           (SELECT count(DISTINCT [x.ssacct]) FROM account_crossref x
            WHERE x.billto = r.lookup_account) AS target_count
    FROM remap_billing_accounts r JOIN order_feed o USING (row_pos)
    WHERE r.lookup_account IS NOT NULL
    GROUP BY r.lookup_account, r.customer
)
SELECT account, customer,
       CASE WHEN target_count = 0 THEN 'unmapped' WHEN target_count > 1 THEN 'conflict'
            WHEN customer IS NULL THEN 'blanked'
            WHEN customer <> account AND customer IN (SELECT billto FROM account_crossref) THEN 'chained'
            ELSE 'mapped' END AS status,
       target_count, line_count, ext_total, last_seen
FROM accounts
