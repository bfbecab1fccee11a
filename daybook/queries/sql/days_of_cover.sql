-- uses: warehouse_demand, lowest_on_hand
WITH items AS (
    SELECT isbn, ingoh, max(business_date) FILTER (ips_qty > 0) AS last_sold,
           CAST(coalesce(sum(ips_qty) FILTER (business_date > (SELECT max(business_date) - 28 FROM order_feed)),
                         0) AS BIGINT) AS recent_units
    FROM lowest_on_hand LEFT JOIN warehouse_demand USING (isbn)
    GROUP BY isbn, ingoh
)
SELECT isbn, ingoh, recent_units,
       CASE WHEN recent_units > 0 THEN greatest(ingoh, 0) * 28 / recent_units END AS cover_days,
       greatest((greatest(recent_units, 0) + 1) // 2 - ingoh, 0) AS transfer_qty, last_sold
FROM items
