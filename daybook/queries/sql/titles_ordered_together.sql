WITH baskets AS (
    SELECT DISTINCT business_date, ordnum, isbn FROM order_feed
    WHERE qty > 0 AND ext > 0 AND ordnum IS NOT NULL AND isbn NOT IN ('', '0')
), lines AS (
    SELECT *, count(*) OVER (PARTITION BY isbn) AS own_orders FROM baskets
), pairs AS (
    SELECT a.isbn, b.isbn AS other_isbn, count(*) AS shared_orders, a.own_orders * b.own_orders AS product
    FROM lines a JOIN lines b USING (business_date, ordnum)
    WHERE a.isbn <> b.isbn
    GROUP BY a.isbn, b.isbn, a.own_orders, b.own_orders HAVING count(*) >= 2
)
SELECT isbn,
       CAST(row_number() OVER (PARTITION BY isbn ORDER BY shared_orders DESC, other_isbn) AS INTEGER)
           AS pair_rank,
       other_isbn, shared_orders,
       shared_orders * (SELECT count(DISTINCT (business_date, ordnum)) FROM baskets) / product AS lift
FROM pairs
QUALIFY pair_rank <= 5
