WITH steps AS (
    SELECT geo, keyword, hour_ts, line_id, is_partial,
           CASE WHEN regexp_full_match(interest, '<1|\d{1,3}(\.0)?')
                THEN coalesce(try_cast(interest AS DOUBLE), 0) END AS own_value,
           hour_ts IS DISTINCT FROM (lag(hour_ts) OVER loaded + INTERVAL 1 HOUR) AS starts
    FROM interest_hourly
    WINDOW loaded AS (PARTITION BY geo, keyword ORDER BY line_id)
), numbered AS (
    SELECT *, max(line_id) FILTER (starts) OVER (PARTITION BY geo, keyword ORDER BY line_id) AS download_id
    FROM steps
    QUALIFY own_value IS NOT NULL
), factors AS (
    SELECT download_id, sum(d.interest) / nullif(sum(own_value), 0) AS scale_factor
    FROM numbered h
    JOIN daily_readings d ON d.geo = h.geo AND d.keyword = h.keyword AND day_start = date_trunc('day', hour_ts)
    WHERE is_partial IS NOT TRUE
    GROUP BY download_id
)
SELECT geo, keyword, hour_ts, download_id, scale_factor, own_value * scale_factor AS scaled_interest
FROM numbered LEFT JOIN factors USING (download_id)
QUALIFY row_number() OVER (PARTITION BY geo, keyword, hour_ts ORDER BY line_id DESC) = 1
