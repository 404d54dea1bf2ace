WITH readings AS (
    SELECT ticker, split_name = 'train' AS is_train, unnest(signal_names) AS signal_name,
           unnest([return_scaled] || interest_scores || [event_prob, volume_buy, volume_sell]) AS v
    FROM hourly_signals JOIN chronological_split USING (ticker, hour_ts) JOIN movement_signal_names ON true
)
SELECT ticker, signal_name, avg(v) FILTER (is_train) AS train_mean, avg(v) FILTER (NOT is_train) AS test_mean,
       (test_mean - train_mean) / nullif(stddev_pop(v) FILTER (is_train), 0) AS shift,
       avg((v = 0)::INT) FILTER (is_train) AS train_zero_share,
       avg((v = 0)::INT) FILTER (NOT is_train) AS test_zero_share
FROM readings
GROUP BY ticker, signal_name
