WITH newest AS (
    SELECT file_id FROM landed_files WHERE feed = 'keywords' ORDER BY landed_at DESC, file_id DESC LIMIT 1
), revised AS (
    SELECT keyword FROM scan_keyword_files JOIN newest USING (file_id)
    UNION ALL
    SELECT keyword FROM keyword_list WHERE NOT EXISTS (SELECT 1 FROM newest)
)
SELECT *, CASE WHEN keyword IN (SELECT keyword FROM keyword_list) THEN 'kept' ELSE 'inserted' END AS change_kind
FROM (
    SELECT hour_ts, keyword, count(*) AS n
    FROM timed_articles JOIN revised ON contains(lower(title), keyword)
    WHERE hour_ts IS NOT NULL GROUP BY ALL
)
