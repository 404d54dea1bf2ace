WITH hours AS (
    SELECT ticker, hour_ts, label, [return_scaled] || interest_scores || [event_prob, volume_buy,
           volume_sell] AS signals
    FROM hourly_signals
)
SELECT own.ticker, own.hour_ts, own.label,
       flatten(list(coalesce(past.signals, [0::DOUBLE FOR v IN own.signals]) ORDER BY lag)) AS features
FROM (SELECT *, unnest(range(1, 25)) AS lag FROM hours) own
LEFT JOIN hours past ON past.ticker = own.ticker AND past.hour_ts = own.hour_ts - to_hours(lag)
GROUP BY ALL
