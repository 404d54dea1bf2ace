-- The logged class probabilities with their decision and what followed.
SELECT model_name, split_name, ticker, hour_ts, class_probs, p.predicted_class, (label + 3) % 3 AS true_class
FROM forecast_log JOIN predicted_class p USING (entry_id) JOIN hourly_price_labels USING (ticker, hour_ts)
WHERE p.predicted_class IS NOT NULL
