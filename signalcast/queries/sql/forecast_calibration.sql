SELECT model_name, split_name, least(greatest(floor(score * 10), 0), 9)::INT AS band, count(*) AS n,
       avg(score) AS mean_score, avg(positive::INT) AS positive_share,
       avg((positive::INT - score) ** 2) AS brier_score
FROM judged_events
GROUP BY ALL
