SELECT ticker, bar_ts AS hour_ts, close_price,
       coalesce(volume_buy, 0) AS volume_buy, coalesce(volume_sell, 0) AS volume_sell
FROM current_bars LEFT JOIN trade_volume v ON pair = ticker AND v.hour_ts = bar_ts
WHERE bar_ts = date_trunc('hour', bar_ts)
