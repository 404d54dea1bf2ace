WITH gaps AS (
    SELECT ticker, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*)::INT AS n_hours
    FROM (
        SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY ticker ORDER BY hour_ts)) AS run
        FROM hourly_price_labels WHERE NOT observed
    )
    GROUP BY ticker, run
)
SELECT g.*,
       CASE WHEN b.hour_ts IS NULL AND a.hour_ts IS NULL THEN 'whole'
            WHEN b.hour_ts IS NULL THEN 'leading'
            WHEN a.hour_ts IS NULL THEN 'trailing'
            ELSE 'inner' END AS gap_kind,
       b.close_price AS close_before, a.close_price AS close_after
FROM gaps g
LEFT JOIN hourly_price_labels b ON b.ticker = g.ticker AND b.hour_ts = first_hour - INTERVAL 1 HOUR
LEFT JOIN hourly_price_labels a ON a.ticker = g.ticker AND a.hour_ts = last_hour + INTERVAL 1 HOUR
