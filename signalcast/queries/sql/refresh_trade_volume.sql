SELECT v.*, CASE WHEN all_later THEN 'inserted' WHEN any_later THEN 'updated' ELSE 'kept' END AS change_kind
FROM trade_volume v
JOIN (
    SELECT pair, date_trunc('hour', open_ts) + INTERVAL 1 HOUR AS hour_ts,
           min(exported_at) > TIMESTAMP '2019-03-01' AS all_later, max(exported_at) > TIMESTAMP '2019-03-01'
               AS any_later
    FROM timed_orders
    WHERE side IN ('Buy', 'Sell') AND lots IS NOT NULL AND close_ts IS NOT NULL
    GROUP BY 1, 2
) USING (pair, hour_ts)
