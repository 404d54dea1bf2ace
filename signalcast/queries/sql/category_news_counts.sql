SELECT hour_ts, category, n, n_all, n / n_all AS news_share
FROM (SELECT hour_ts, category, count(*) AS n FROM category_articles GROUP BY ALL)
JOIN (SELECT hour_ts, count(*) AS n_all FROM timed_articles GROUP BY ALL) USING (hour_ts)
