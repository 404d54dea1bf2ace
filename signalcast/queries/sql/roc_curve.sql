SELECT DISTINCT model_name, split_name, score AS threshold,
       count(*) FILTER (positive) OVER above AS tp, count(*) FILTER (NOT positive) OVER above AS fp,
       tp / nullif(count(*) FILTER (positive) OVER whole, 0) AS tpr,
       fp / nullif(count(*) FILTER (NOT positive) OVER whole, 0) AS fpr
FROM judged_events
WINDOW whole AS (PARTITION BY model_name, split_name), above AS (PARTITION BY model_name,
    split_name ORDER BY score DESC)
