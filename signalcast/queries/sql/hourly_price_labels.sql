WITH grid AS (
    SELECT t.ticker, hour_ts, close_price AS seen, bar_ts
    FROM (SELECT DISTINCT ticker FROM current_bars) t
    JOIN period_hours ON true
    LEFT JOIN current_bars b ON b.ticker = t.ticker AND bar_ts = hour_ts
), anchors AS (
    SELECT *,
           last_value(seen IGNORE NULLS) OVER back AS v0, epoch(max(bar_ts) OVER back) / 3600 AS h0,
           last_value(seen IGNORE NULLS) OVER ahead AS v1, epoch(min(bar_ts) OVER ahead) / 3600 AS h1
    FROM grid
    WINDOW back AS (PARTITION BY ticker ORDER BY hour_ts), ahead AS (PARTITION BY ticker ORDER BY hour_ts DESC)
), closes AS (
    SELECT ticker, hour_ts, seen IS NOT NULL AS observed,
           coalesce(seen, (v1 - v0) / (h1 - h0) * (epoch(hour_ts) / 3600 - h0) + v0, v0) AS close_price
    FROM anchors
), moves AS (
    SELECT *, lead(close_price) OVER (PARTITION BY ticker ORDER BY hour_ts) AS next_close,
           next_close - close_price AS price_move
    FROM closes
), scaled AS (
    SELECT *, price_move / nullif(max(price_move) OVER series - min(price_move) OVER series, 0) AS return_scaled
    FROM moves
    WINDOW series AS (PARTITION BY ticker)
)
SELECT ticker, hour_ts, close_price, observed, 100 * price_move / nullif(next_close, 0) AS return_pct, return_scaled,
       CASE WHEN return_scaled > 0.01 THEN 1 WHEN return_scaled < -0.01 THEN -1 ELSE 0 END AS label
FROM scaled
