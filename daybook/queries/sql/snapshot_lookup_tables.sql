WITH entries AS (
    SELECT 'account_crossref' AS lookup_name, billto AS k, ssacct AS v FROM account_crossref
    UNION ALL SELECT 'item_master', trim(itemno, ' '), item_desc FROM item_master
    UNION ALL SELECT 'on_hand', isbn, CAST(ingoh AS VARCHAR) FROM on_hand
    UNION ALL SELECT 'report_flags', reportname, data_flag FROM report_flags
), counted AS (
    SELECT *, count(*) OVER same_key AS key_rows, count(DISTINCT [v]) OVER same_key AS key_values
    FROM entries WINDOW same_key AS (PARTITION BY lookup_name, k)
)
SELECT lookup_name, count(key_rows) AS row_count, count(key_rows) - count(k) AS null_keys,
       count(key_rows) - count(v) AS null_values, count(DISTINCT k) AS distinct_keys,
       count(DISTINCT k) FILTER (key_rows > 1) AS repeated_keys,
       count(DISTINCT k) FILTER (key_values > 1) AS conflicting_keys
FROM (SELECT unnest(['account_crossref', 'item_master', 'on_hand', 'report_flags']) AS lookup_name)
LEFT JOIN counted USING (lookup_name)
GROUP BY lookup_name
