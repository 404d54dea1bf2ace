SELECT DISTINCT category, article_id, crawled_at FROM article_search WHERE crawled_at IS NOT NULL
