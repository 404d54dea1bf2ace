SELECT file_id, try_cast(item ->> 'article_id' AS BIGINT) AS article_id, item ->> 'title' AS title,
       times[1] AS crawled_at, times[2] AS published_at
FROM (
    SELECT *, list_transform([item ->> 'crawled', item ->> 'published'], lambda t:
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
             THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END) AS times
    FROM landed_articles WHERE file_name GLOB 'merged*.json'
)
