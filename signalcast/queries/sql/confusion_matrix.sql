WITH cells AS (
    SELECT model_name, split_name, (cell // 3)::INT AS true_class, (cell % 3)::INT AS predicted_class,
           count(*) FILTER (j.true_class * 3 + j.predicted_class = cell) AS n
    FROM (SELECT *, unnest(range(9)) AS cell FROM judged_classes) j
    GROUP BY model_name, split_name, cell
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY model_name, split_name, true_class), 0) AS share_of_true,
       n / nullif(sum(n) OVER (PARTITION BY model_name, split_name, predicted_class), 0) AS share_of_predicted
FROM cells
