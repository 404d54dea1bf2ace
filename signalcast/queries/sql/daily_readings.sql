-- Per series and day, the readable interest that was loaded last.
SELECT geo, keyword, day_date::TIMESTAMP AS day_start, coalesce(try_cast(interest AS DOUBLE), 0)::INT AS interest
FROM interest_daily d
WHERE regexp_full_match(d.interest, '<1|\d{1,3}(\.0)?')
QUALIFY row_number() OVER (PARTITION BY geo, keyword, day_date ORDER BY line_id DESC) = 1
