SELECT ticker, k.keyword, count(n) AS n_flagged, count(n) FILTER (label <> 0) AS n_events,
       n_events / nullif(n_flagged, 0) / nullif(avg(abs(label)), 0) AS lift
FROM hourly_price_labels l
JOIN keyword_list k ON true
LEFT JOIN (SELECT * FROM news_term_matrix JOIN period_hours USING (hour_ts)) m
  ON m.keyword = k.keyword AND m.hour_ts = l.hour_ts - INTERVAL 1 HOUR
GROUP BY 1, 2
