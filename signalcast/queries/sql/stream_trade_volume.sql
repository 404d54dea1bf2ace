SELECT * FROM trade_volume
