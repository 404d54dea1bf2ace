WITH news AS (
    SELECT hour_ts, list(coalesce(n, 0) ORDER BY keyword_index) AS news_counts
    FROM period_hours JOIN keyword_list ON true LEFT JOIN news_term_matrix USING (hour_ts, keyword)
    GROUP BY hour_ts
), regional AS (
    SELECT * FROM normalize_interest WHERE geo = 'US'
), searches AS (
    SELECT hour_ts, list(coalesce(score, 0) ORDER BY keyword) AS interest_scores
    FROM period_hours JOIN (SELECT DISTINCT keyword FROM regional) ON true LEFT JOIN regional USING (hour_ts, keyword)
    GROUP BY hour_ts
)
SELECT ticker, hour_ts, label, coalesce(return_scaled, 0) AS return_scaled,
       coalesce(news_counts, []) AS news_counts, coalesce(interest_scores, []) AS interest_scores,
       coalesce(event_prob, 0) AS event_prob,
       coalesce(volume_buy, 0) AS volume_buy, coalesce(volume_sell, 0) AS volume_sell
FROM hourly_price_labels
LEFT JOIN news USING (hour_ts)
LEFT JOIN searches USING (hour_ts)
LEFT JOIN logged_event_probs USING (ticker, hour_ts)
LEFT JOIN (SELECT pair AS ticker, * FROM trade_volume) USING (ticker, hour_ts)
