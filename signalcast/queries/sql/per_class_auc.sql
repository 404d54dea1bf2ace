SELECT model_name, split_name, class_index, count(*) FILTER (positive) AS n_pos,
       count(*) FILTER (NOT positive) AS n_neg,
       (sum(mean_rank) FILTER (positive) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM (
    SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mean_rank
    FROM class_cases WINDOW ranked AS (PARTITION BY model_name, split_name, class_index ORDER BY score)
)
GROUP BY 1, 2, 3
