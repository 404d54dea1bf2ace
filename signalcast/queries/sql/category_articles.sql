-- One row per article row and category that has a term in its title.
SELECT a.*, category
FROM timed_articles a
JOIN (SELECT category, list(lower(term)) AS listed FROM keyword_terms WHERE term <> '' GROUP BY category)
  ON len(list_filter(listed, lambda k: contains(lower(title), k))) > 0
