WITH trades AS (
    SELECT *, lots::DECIMAL(30, 5) * 100000 AS units, coalesce(close_ts, 'infinity') AS held_until
    FROM upsert_orders
    WHERE side IN ('Buy', 'Sell') AND lots IS NOT NULL AND open_ts <= TIMESTAMP '2019-03-31 23:00:00'
      AND (is_open OR close_ts >= open_ts)
), held AS (
    SELECT pair, hour_ts, sum(units) FILTER (side = 'Buy') AS bought, sum(units) FILTER (side = 'Sell') AS sold
    FROM trades JOIN period_hours ON open_ts <= hour_ts AND hour_ts < held_until
    GROUP BY ALL
)
SELECT pair, hour_ts, coalesce(bought, 0)::DOUBLE AS units_long, coalesce(sold, 0)::DOUBLE AS units_short
FROM (SELECT DISTINCT pair FROM trades) JOIN period_hours ON true LEFT JOIN held USING (pair, hour_ts)
