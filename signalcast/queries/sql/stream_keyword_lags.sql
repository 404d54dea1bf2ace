SELECT k.keyword, k.hour_ts, list(coalesce(n, 0) ORDER BY lag) AS lags
FROM (
    SELECT keyword, (SELECT max(hour_ts) FROM news_term_matrix) + INTERVAL 1 HOUR AS hour_ts, unnest(range(1,
           25)) AS lag
    FROM keyword_list
) k
LEFT JOIN news_term_matrix m ON m.keyword = k.keyword AND m.hour_ts = k.hour_ts - to_hours(lag)
WHERE k.hour_ts IS NOT NULL
GROUP BY ALL
