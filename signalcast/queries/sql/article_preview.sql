SELECT category, (row_number() OVER (PARTITION BY category ORDER BY crawled_at, article_id))::INT AS place,
       article_id, crawled_at
FROM article_search
WHERE crawled_at IS NOT NULL
QUALIFY place <= 5
