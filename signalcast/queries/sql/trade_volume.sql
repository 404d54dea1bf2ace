SELECT pair, open_hour AS hour_ts,
       (sum(units) FILTER (is_sell = 1))::DOUBLE AS volume_sell,
       (sum(units) FILTER (is_buy = 1))::DOUBLE AS volume_buy
FROM closed_orders
GROUP BY ALL
