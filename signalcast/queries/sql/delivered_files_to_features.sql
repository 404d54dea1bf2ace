WITH anchors AS (
    SELECT t.ticker, hour_ts,
           last_value(close_price IGNORE NULLS) OVER back AS v0, epoch(max(bar_ts) OVER back) / 3600 AS h0,
           last_value(close_price IGNORE NULLS) OVER ahead AS v1, epoch(min(bar_ts) OVER ahead) / 3600 AS h1
    FROM (SELECT DISTINCT ticker FROM landed_bars) t
    JOIN period_hours ON true
    LEFT JOIN landed_bars b ON b.ticker = t.ticker AND bar_ts = hour_ts
    WINDOW back AS (PARTITION BY t.ticker ORDER BY hour_ts), ahead AS (PARTITION BY t.ticker ORDER BY hour_ts DESC)
), moves AS (
    SELECT ticker, hour_ts, lead(close_price) OVER (PARTITION BY ticker ORDER BY hour_ts) - close_price AS price_move
    FROM (
        SELECT *, coalesce((v1 - v0) / nullif(h1 - h0, 0) * (epoch(hour_ts) / 3600 - h0) + v0, v0) AS close_price
        FROM anchors
    )
), scaled AS (
    SELECT *, coalesce(price_move / nullif(max(price_move) OVER series - min(price_move) OVER series, 0), 0) AS ret
    FROM moves
    WINDOW series AS (PARTITION BY ticker)
), regional AS (
    SELECT * FROM landed_scores WHERE geo = 'US'
), searches AS (
    SELECT hour_ts, list(coalesce(score, 0) ORDER BY keyword) AS scores
    FROM period_hours JOIN (SELECT DISTINCT keyword FROM regional) ON true LEFT JOIN regional USING (hour_ts, keyword)
    GROUP BY hour_ts
), hours AS (
    SELECT ticker, hour_ts, CASE WHEN ret > 0.01 THEN 1 WHEN ret < -0.01 THEN -1 ELSE 0 END AS label,
           [ret] || coalesce(scores, []) || [coalesce(volume_buy, 0), coalesce(volume_sell, 0)] AS signals
    FROM scaled
    LEFT JOIN searches USING (hour_ts)
    LEFT JOIN (SELECT pair AS ticker, * FROM landed_volume) USING (ticker, hour_ts)
)
SELECT own.ticker, own.hour_ts, own.label,
       flatten(list(coalesce(past.signals, [0::DOUBLE FOR v IN own.signals]) ORDER BY lag)) AS features
FROM (SELECT *, unnest(range(1, 25)) AS lag FROM hours) own
LEFT JOIN hours past ON past.ticker = own.ticker AND past.hour_ts = own.hour_ts - to_hours(lag)
GROUP BY ALL
