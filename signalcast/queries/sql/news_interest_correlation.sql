SELECT geo, keyword, lag_hours, count(*) AS n,
       CASE WHEN min(score) < max(score) AND min(headlines) < max(headlines) THEN corr(score, headlines) END
           AS correlation
FROM (
    SELECT s.*, coalesce(m.n, 0) AS headlines
    FROM (SELECT *, unnest(range(25))::INT AS lag_hours FROM normalize_interest) s
    LEFT JOIN news_term_matrix m ON m.keyword = lower(s.keyword) AND m.hour_ts = s.hour_ts - to_hours(lag_hours)
)
GROUP BY geo, keyword, lag_hours
