SELECT s.*, d.interest AS daily_value, coalesce(h.interest, 0) AS hourly_value,
       (daily_value * hourly_value)::DOUBLE AS score
FROM (
    SELECT geo, keyword, unnest(generate_series(min(day_start), max(day_start), INTERVAL 1 HOUR)) AS hour_ts
    FROM daily_readings GROUP BY geo, keyword
) s
ASOF JOIN daily_readings d ON d.geo = s.geo AND d.keyword = s.keyword AND s.hour_ts >= d.day_start
LEFT JOIN hourly_readings h ON h.geo = s.geo AND h.keyword = s.keyword AND h.hour_ts = s.hour_ts
