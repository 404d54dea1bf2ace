SELECT unnest(generate_series(TIMESTAMP '2018-10-01', TIMESTAMP '2019-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour_ts
