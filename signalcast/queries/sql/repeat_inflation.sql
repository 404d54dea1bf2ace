SELECT keyword, crawled_at::DATE AS crawl_day, count(*) AS n_rows, count(DISTINCT article_id) AS n_articles,
       count(DISTINCT lower(title)) AS n_titles, n_rows / n_articles AS inflation
FROM keyword_mentions
GROUP BY 1, 2
