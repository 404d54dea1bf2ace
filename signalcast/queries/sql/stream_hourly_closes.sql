WITH sampled AS (
    SELECT * FROM current_bars WHERE bar_ts = date_trunc('hour', bar_ts)
)
SELECT g.*, coalesce(
           (b.close_price - a.close_price) / date_diff('hour', a.bar_ts, b.bar_ts) * date_diff('hour',
               a.bar_ts, hour_ts), 0
       ) + a.close_price AS close_price,
       a.bar_ts = hour_ts AS observed
FROM (
    SELECT ticker, unnest(generate_series(min(bar_ts), max(bar_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM sampled GROUP BY ticker
) g
ASOF JOIN sampled a ON a.ticker = g.ticker AND hour_ts >= a.bar_ts
ASOF LEFT JOIN sampled b ON b.ticker = g.ticker AND hour_ts < b.bar_ts
