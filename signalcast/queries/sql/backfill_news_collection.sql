WITH selected AS (
    SELECT *, min(run_ts) OVER (PARTITION BY category, article_id) AS first_run
    FROM (SELECT *, date_trunc('hour', crawled_at) + to_hours(unnest(range(7))) AS run_ts FROM article_search)
    WHERE crawled_at > run_ts - INTERVAL 6 HOUR AND crawled_at <= run_ts
)
SELECT run_ts, category, count(*) AS n_rows, count(DISTINCT article_id) AS n_articles,
       count(DISTINCT article_id) FILTER (run_ts = first_run) AS n_new
FROM selected
GROUP BY ALL
