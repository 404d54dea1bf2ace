SELECT order_id, pair, side, lots, coalesce(close_time = '1/1/0001 12:00:00 AM', false) AS is_open, open_ts, close_ts,
       min(exported_at) OVER (PARTITION BY order_id) AS first_exported_at, exported_at AS last_exported_at
FROM timed_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
