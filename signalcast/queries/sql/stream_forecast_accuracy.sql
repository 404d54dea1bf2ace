SELECT model_name, hour_ts::DATE AS forecast_day, count(*) AS n,
       count(*) FILTER (predicted_class = true_class) AS n_correct, n_correct / n AS accuracy
FROM judged_classes
GROUP BY 1, 2
