SELECT 'volume' AS source_name, pair AS owner_name, hour_ts, signal_name, signal_value
FROM trade_volume UNPIVOT (signal_value FOR signal_name IN (volume_sell, volume_buy))
UNION ALL
SELECT 'interest', geo, hour_ts, keyword || '_score', score FROM normalize_interest
