-- The hourly volume of the delivered closed orders.
SELECT pair, date_trunc('hour', times[1]) + INTERVAL 1 HOUR AS hour_ts,
       (sum(lots::DECIMAL(30, 5) * 100000) FILTER (side = 'Sell'))::DOUBLE AS volume_sell,
       (sum(lots::DECIMAL(30, 5) * 100000) FILTER (side = 'Buy'))::DOUBLE AS volume_buy
FROM (
    SELECT *, list_transform([open_time, close_time], lambda t:
        CASE WHEN t <> '1/1/0001 12:00:00 AM' AND regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
             THEN try_strptime(t, '%m/%d/%Y %I:%M:%S %p') - INTERVAL 8 HOUR END) AS times
    FROM scan_order_files
)
WHERE side IN ('Buy', 'Sell') AND list_count(times) = 2
GROUP BY ALL
