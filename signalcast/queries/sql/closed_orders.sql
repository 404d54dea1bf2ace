SELECT order_id, pair, (side = 'Buy')::INT AS is_buy, (side = 'Sell')::INT AS is_sell,
       (lots::DECIMAL(30, 5) * 100000)::BIGINT AS units, open_ts, close_ts,
       date_trunc('hour', open_ts) + INTERVAL 1 HOUR AS open_hour,
       date_trunc('hour', close_ts) + INTERVAL 1 HOUR AS close_hour
FROM timed_orders
WHERE side IN ('Buy', 'Sell') AND lots IS NOT NULL AND open_ts IS NOT NULL AND close_ts IS NOT NULL
