SELECT row_pos, business_date, f1, fdate, san, isbn10, f5, isbn, invcode, qty
FROM stock_feed
WHERE invcode = 'QH' AND san = '631760X'
