-- The raw bars that have a ticker, a finite close and a real time.
SELECT * FROM (
    SELECT line_id, ticker, close_price,
           try_strptime(bar_date || ' ' || lpad(bar_time::VARCHAR, 6, '0'), '%Y%m%d %H%M%S') AS bar_ts
    FROM price_bars
    WHERE ticker IS NOT NULL AND isfinite(close_price)
      AND bar_date BETWEEN 10000101 AND 99991231 AND bar_time BETWEEN 0 AND 235959
) WHERE bar_ts IS NOT NULL
