-- The exact columns of the return risk.
SELECT row_pos, business_date, billto, isbn,
       EXISTS (SELECT * FROM order_feed r
               WHERE r.ext < 0 AND r.billto = s.billto AND r.isbn = s.isbn
                 AND r.business_date - s.business_date BETWEEN 1 AND 28) AS returned
FROM order_feed s
WHERE qty > 0 AND ext > 0 AND billto IS NOT NULL AND isbn IS NOT NULL
  AND business_date > (SELECT max(business_date) - 35 FROM order_feed)
