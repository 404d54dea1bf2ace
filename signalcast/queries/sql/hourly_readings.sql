-- Per series and hour, the readable interest that was loaded last.
SELECT geo, keyword, hour_ts, coalesce(try_cast(interest AS DOUBLE), 0)::INT AS interest
FROM interest_hourly h
WHERE regexp_full_match(h.interest, '<1|\d{1,3}(\.0)?')
QUALIFY row_number() OVER (PARTITION BY geo, keyword, hour_ts ORDER BY line_id DESC) = 1
