SELECT keyword, coalesce(sum(n), 0)::BIGINT AS n_total, count(n) AS n_hours, coalesce(max(n), 0) AS n_peak,
       n_total >= 0 AS kept
FROM keyword_list LEFT JOIN (SELECT * FROM news_term_matrix JOIN period_hours USING (hour_ts)) USING (keyword)
GROUP BY keyword
