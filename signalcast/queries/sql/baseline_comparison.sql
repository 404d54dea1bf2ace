SELECT model_name, split_name, count(*) AS n,
       count(*) FILTER (true_class = predicted_class) / n AS model_accuracy,
       count(*) FILTER (true_class = 0) / n AS random_walk_accuracy,
       count(*) FILTER (true_class = coalesce((label + 3) % 3, 0)) / n AS persistence_accuracy,
       model_accuracy > greatest(random_walk_accuracy, persistence_accuracy) AS beats_baselines
FROM judged_classes j
LEFT JOIN hourly_price_labels l ON l.ticker = j.ticker AND l.hour_ts = j.hour_ts - INTERVAL 1 HOUR
GROUP BY 1, 2
