SELECT ticker, threshold,
       count(*) FILTER (return_scaled > threshold) AS n_up,
       count(*) FILTER (coalesce(abs(return_scaled), 0) <= threshold) AS n_steady,
       count(*) FILTER (return_scaled < -threshold) AS n_down
FROM (SELECT *, unnest([0.0025, 0.005, 0.01, 0.02, 0.04]::DOUBLE[]) AS threshold FROM hourly_price_labels)
GROUP BY ticker, threshold
