SELECT category, (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word))::INT AS place,
       word, count(*) AS n_estimate
FROM (SELECT category, unnest(list_distinct(regexp_extract_all(lower(title), '\pL+'))) AS word FROM category_articles)
WHERE length(word) >= 3 AND word NOT IN (SELECT lower(trim(term, ' ')) FROM keyword_terms)
GROUP BY category, word
QUALIFY place <= 25
