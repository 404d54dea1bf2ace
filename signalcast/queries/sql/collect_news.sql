SELECT category, TIMESTAMP '2019-04-08 18:00:00' AS batch_start, article_id, crawled_at, title
FROM search_hits
WHERE crawled_at > batch_start
