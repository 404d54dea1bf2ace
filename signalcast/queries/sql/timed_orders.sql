-- The raw orders with their times in UTC; null where unreadable or still open.
SELECT * EXCLUDE (times), times[1] AS open_ts, times[2] AS close_ts
FROM (
    SELECT *, list_transform([open_time, close_time], lambda t:
        CASE WHEN t <> '1/1/0001 12:00:00 AM' AND regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
             THEN try_strptime(t, '%m/%d/%Y %I:%M:%S %p') - INTERVAL 8 HOUR END) AS times
    FROM trade_orders
)
