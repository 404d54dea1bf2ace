-- Per ticker and time, the usable bar that was loaded last.
SELECT ticker, bar_ts, close_price
FROM usable_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY line_id DESC) = 1
