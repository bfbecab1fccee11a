-- The stock rows that count: the last of each day, site, item and state.
SELECT * FROM stock_feed
QUALIFY row_pos = max(row_pos) OVER (PARTITION BY business_date, san, isbn, invcode)
