SELECT model_name, split_name, count(*) FILTER (positive) AS n,
       (sum(mean_rank) FILTER (positive) - n * (n + 1) / 2) / (2 * n * n) AS auc
FROM (
    SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mean_rank
    FROM class_cases WINDOW ranked AS (PARTITION BY model_name, split_name ORDER BY score)
)
GROUP BY 1, 2
