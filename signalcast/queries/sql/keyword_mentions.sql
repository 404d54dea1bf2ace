-- One row per crawled article row and keyword in its title.
SELECT a.*, keyword
FROM timed_articles a JOIN keyword_list ON contains(lower(title), keyword)
WHERE crawled_at IS NOT NULL
