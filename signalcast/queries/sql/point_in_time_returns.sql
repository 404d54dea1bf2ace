WITH known AS (
    SELECT h.ticker, hour_ts, b.close_price, date_diff('second', bar_ts, hour_ts) AS age_seconds,
           b.close_price - lag(b.close_price) OVER (PARTITION BY h.ticker ORDER BY hour_ts) AS past_move
    FROM hourly_price_labels h
    ASOF LEFT JOIN current_bars b ON b.ticker = h.ticker AND hour_ts >= bar_ts
)
SELECT *, past_move / nullif(max(past_move) OVER so_far - min(past_move) OVER so_far, 0) AS move_scaled
FROM known
WINDOW so_far AS (PARTITION BY ticker ORDER BY hour_ts)
