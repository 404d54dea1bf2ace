WITH sampled AS (
    SELECT ticker, hour_ts, close_price FROM upsert_price_bars JOIN period_hours ON hour_ts = bar_ts
), closes AS (
    SELECT g.*, coalesce(
        (b.close_price - a.close_price) / date_diff('hour', a.hour_ts, b.hour_ts) * date_diff('hour',
            a.hour_ts, g.hour_ts), 0
    ) + a.close_price AS close_price
    FROM (SELECT * FROM (SELECT DISTINCT ticker FROM upsert_price_bars) JOIN period_hours ON true) g
    ASOF LEFT JOIN sampled a ON a.ticker = g.ticker AND g.hour_ts >= a.hour_ts
    ASOF LEFT JOIN sampled b ON b.ticker = g.ticker AND g.hour_ts < b.hour_ts
), scaled AS (
    SELECT ticker, hour_ts, close_price,
           price_move / nullif(max(price_move) OVER series - min(price_move) OVER series, 0) AS return_scaled
    FROM (SELECT *, lead(close_price) OVER (PARTITION BY ticker ORDER BY hour_ts) - close_price
        AS price_move FROM closes)
    WINDOW series AS (PARTITION BY ticker)
)
SELECT restated.*, stored.label AS old_label, restated.label IS DISTINCT FROM stored.label AS relabelled
FROM (
    SELECT *, CASE WHEN return_scaled > 0.01 THEN 1 WHEN return_scaled < -0.01 THEN -1 ELSE 0 END AS label FROM scaled
) restated
LEFT JOIN hourly_price_labels stored USING (ticker, hour_ts)
