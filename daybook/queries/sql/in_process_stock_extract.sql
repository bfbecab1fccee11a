SELECT * FROM stock_feed WHERE invcode = 'OP' AND san = '631760X'
