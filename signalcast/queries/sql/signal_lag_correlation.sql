WITH pairs AS (
    SELECT ticker, return_scaled, unnest(features) AS feature, generate_subscripts(features, 1) - 1 AS place
    FROM movement_features JOIN hourly_price_labels USING (ticker, hour_ts)
), measured AS (
    SELECT ticker, place, count(return_scaled) AS n,
           CASE WHEN min(feature + 0 * return_scaled) < max(feature + 0 * return_scaled)
                 AND min(return_scaled) < max(return_scaled) THEN corr(feature, return_scaled) END AS correlation
    FROM pairs GROUP BY ticker, place
)
SELECT ticker, signal_names[place % len(signal_names) + 1] AS signal_name,
       (place // len(signal_names) + 1)::INT AS lag_hours, n, correlation
FROM measured JOIN movement_signal_names ON true
