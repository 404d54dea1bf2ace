SELECT ticker, hour_ts, arg_max(event_prob, entry_id) AS event_prob
FROM forecast_log l WHERE isfinite(l.event_prob) GROUP BY ALL
