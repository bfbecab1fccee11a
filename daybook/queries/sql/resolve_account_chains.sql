WITH RECURSIVE mapping AS (
    SELECT billto, max(ssacct) AS target FROM account_crossref WHERE billto IS NOT NULL GROUP BY billto
), walk(origin, reached, visited) AS (
    SELECT billto, billto, [billto] FROM mapping
    UNION ALL
    SELECT origin, target, list_append(visited, target)
    FROM walk JOIN mapping ON billto = reached WHERE NOT list_contains(visited, target)
), ends AS (
    SELECT * FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY origin)
)
SELECT origin AS billto,
       CASE WHEN m.billto IS NULL OR m.target = reached THEN 'resolved' WHEN m.target IS NULL THEN 'blank'
            ELSE 'cycle' END AS status,
       CASE WHEN status = 'resolved' THEN reached END AS final_account,
       CASE WHEN status = 'resolved' THEN CAST(len(visited) - 1 AS INTEGER) END AS hops
FROM ends LEFT JOIN mapping m ON m.billto = reached
