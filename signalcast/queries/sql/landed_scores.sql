-- The interest scores of the delivered readings that landed last.
WITH days AS (
    SELECT geo, keyword, day_date::TIMESTAMP AS day_start, arg_max(interest, (landed_at, file_id, line_no)) AS interest
    FROM landed_daily_lines GROUP BY ALL
), hours AS (
    SELECT geo, keyword, hour_ts, arg_max(interest, (landed_at, file_id, line_no)) AS interest
    FROM scan_hourly_interest_files JOIN landed_files USING (file_id) GROUP BY ALL
)
SELECT s.*, (d.interest * coalesce(h.interest, 0))::DOUBLE AS score
FROM (
    SELECT geo, keyword, unnest(generate_series(min(day_start), max(day_start), INTERVAL 1 HOUR)) AS hour_ts
    FROM days GROUP BY geo, keyword
) s
ASOF JOIN days d ON d.geo = s.geo AND d.keyword = s.keyword AND s.hour_ts >= d.day_start
LEFT JOIN hours h ON h.geo = s.geo AND h.keyword = s.keyword AND h.hour_ts = s.hour_ts
