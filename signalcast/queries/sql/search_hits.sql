-- One row per article row in scope and category with a whole-word hit.
WITH searched AS (
    SELECT DISTINCT category, lower(trim(term, ' ')) AS phrase FROM keyword_terms WHERE phrase <> ''
), containing AS (
    SELECT *, ' ' || lower(title) || ' ' AS padded
    FROM (SELECT DISTINCT title FROM news_articles) JOIN searched ON contains(lower(title), phrase)
), hits AS (
    SELECT title, category, list(phrase ORDER BY phrase) AS terms
    FROM containing
    WHERE len(list_filter(range(2, length(padded)), lambda i:
        substr(padded, i, length(phrase)) = phrase
        AND NOT regexp_matches(padded[i - 1] || padded[i + length(phrase)], '[\pL\p{Nd}]'))) > 0
    GROUP BY ALL
)
SELECT category, article_id, crawled_at, title, terms, hour_ts, fetched_at
FROM timed_articles JOIN hits USING (title)
WHERE lower(lang) = 'english' AND lower(site_type) = 'news'
  AND list_has_any(list_transform(locations, lambda p: lower(p)), ['united states', 'united kingdom', 'australia'])
