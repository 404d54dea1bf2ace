-- The logged event probabilities with what followed.
SELECT model_name, split_name, event_prob AS score, label <> 0 AS positive
FROM forecast_log JOIN hourly_price_labels USING (ticker, hour_ts)
WHERE isfinite(event_prob)
