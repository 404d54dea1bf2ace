WITH ranked AS (
    SELECT *, avg(positive::INT) OVER (PARTITION BY model_name, split_name, class_index ORDER BY score DESC) AS so_far
    FROM class_cases
), averaged AS (
    SELECT model_name, split_name, class_index, avg(so_far) FILTER (positive) AS average_precision
    FROM ranked GROUP BY ALL
), cells AS (
    SELECT *, true_class AS class_index,
           (sum(n) OVER (PARTITION BY model_name, split_name, true_class))::BIGINT AS n_true,
           sum(n) OVER (PARTITION BY model_name, split_name, predicted_class) AS n_chosen
    FROM confusion_matrix
)
SELECT model_name, split_name, class_index, n_true, share_of_predicted AS precision, share_of_true AS recall,
       2 * n / nullif(n_true + n_chosen, 0) AS f1, average_precision
FROM cells JOIN averaged USING (model_name, split_name, class_index)
WHERE true_class = predicted_class
