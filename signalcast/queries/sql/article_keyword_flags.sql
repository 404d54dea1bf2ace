SELECT article_id, lower(title) AS title_lower,
       coalesce(list_filter(listed, lambda k: contains(lower(title), k)), []) AS keywords,
       hour_ts AS crawled_hour, date_trunc('hour', published_at) + INTERVAL 1 HOUR AS published_hour
FROM (SELECT *, (SELECT list(keyword ORDER BY keyword_index) FROM keyword_list) AS listed FROM timed_articles)
