-- The raw articles with their times in UTC; null where unreadable.
SELECT * EXCLUDE (times), times[1] AS crawled_at, times[2] AS published_at,
       date_trunc('hour', times[1]) + INTERVAL 1 HOUR AS hour_ts
FROM (
    SELECT *, list_transform([crawled, published], lambda t:
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
             THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END) AS times
    FROM news_articles
)
