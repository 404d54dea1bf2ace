SELECT l.ticker, date_trunc('month', l.hour_ts)::DATE AS month_start, count(*) AS n_hours,
       count(*) FILTER (observed) AS n_price,
       count(v.pair) AS n_volume,
       count(*) FILTER (l.hour_ts IN (SELECT hour_ts FROM news_term_matrix)) AS n_news,

           count(*) FILTER (l.hour_ts IN (SELECT hour_ts FROM normalize_interest WHERE geo = 'US' AND score > 0)) AS n_interest,
       count(e.ticker) AS n_event
FROM hourly_price_labels l
LEFT JOIN trade_volume v ON v.pair = l.ticker AND v.hour_ts = l.hour_ts
LEFT JOIN logged_event_probs e ON e.ticker = l.ticker AND e.hour_ts = l.hour_ts
GROUP BY 1, 2
