SELECT hour_ts, keyword, count(*) AS n, count(DISTINCT article_id) AS n_articles
FROM search_hits JOIN keyword_list ON contains(lower(title), keyword)
WHERE crawled_at > fetched_at - INTERVAL 6 HOUR
GROUP BY ALL
