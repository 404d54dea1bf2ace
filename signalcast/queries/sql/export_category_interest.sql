WITH listed AS (
    SELECT category, term AS keyword, min(term_id) AS term_id FROM keyword_terms WHERE term <> '' GROUP BY ALL
), covered AS (
    SELECT DISTINCT category, geo, hour_ts
    FROM hourly_readings JOIN listed USING (keyword)
    WHERE hour_ts BETWEEN TIMESTAMP '2018-10-01' AND TIMESTAMP '2019-04-08 23:00:00'
)
SELECT category, geo, hour_ts, list(interest ORDER BY term_id) AS interests
FROM covered JOIN listed USING (category) LEFT JOIN hourly_readings USING (geo, keyword, hour_ts)
GROUP BY ALL
