WITH hours AS (
    SELECT DISTINCT hour_ts, news_counts::DOUBLE[] AS signals FROM hourly_signals
), lagged AS (
    SELECT own.hour_ts, flatten(list(coalesce(past.signals, [0 * v FOR v IN own.signals]) ORDER BY lag)) AS features
    FROM (SELECT *, unnest(range(1, 25)) AS lag FROM hours) own
    LEFT JOIN hours past ON past.hour_ts = own.hour_ts - to_hours(lag)
    GROUP BY own.hour_ts
)
SELECT ticker, hour_ts, label, features FROM hourly_price_labels JOIN lagged USING (hour_ts)
