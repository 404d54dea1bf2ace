SELECT own.ticker, own.hour_ts, own.label,
       flatten(list([coalesce(v, 0) FOR v IN [past.return_scaled, past.volume_buy, past.volume_sell]] ORDER BY lag))
           AS features
FROM (SELECT *, unnest(range(1, 25)) AS lag FROM hourly_price_labels) own
LEFT JOIN hourly_signals past ON past.ticker = own.ticker AND past.hour_ts = own.hour_ts - to_hours(lag)
GROUP BY ALL
