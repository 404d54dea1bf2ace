SELECT DISTINCT model_name, split_name, curve_name, score AS threshold,
       count(*) FILTER (positive) OVER above / nullif(count(*) FILTER (positive) OVER whole, 0) AS tpr,
       count(*) FILTER (NOT positive) OVER above / nullif(count(*) FILTER (NOT positive) OVER whole, 0) AS fpr
FROM (SELECT *, unnest([['steady', 'up', 'down'][class_index + 1], 'micro']) AS curve_name FROM class_cases)
WINDOW whole AS (PARTITION BY model_name, split_name, curve_name),
       above AS (PARTITION BY model_name, split_name, curve_name ORDER BY score DESC)
