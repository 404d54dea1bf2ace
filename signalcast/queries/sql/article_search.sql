SELECT category, article_id, crawled_at, terms FROM search_hits
