SELECT own.*, (coalesce(sum(past.n), 0) + 1) / 168 AS usual_n, (own.n - usual_n) / sqrt(usual_n) AS surprise
FROM news_term_matrix own
LEFT JOIN news_term_matrix past
  ON past.keyword = own.keyword AND date_diff('hour', past.hour_ts, own.hour_ts) BETWEEN 1 AND 168
WHERE own.n >= 3 AND own.hour_ts >= (SELECT min(hour_ts) + INTERVAL 168 HOUR FROM news_term_matrix)
GROUP BY own.hour_ts, own.keyword, own.n
HAVING surprise >= 4
