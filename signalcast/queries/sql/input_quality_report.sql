SELECT 'price_bars' AS table_name, unnest(['unusable', 'superseded']) AS check_name, count(*) AS n_rows,
       unnest([
           count(*) - (SELECT count(*) FROM usable_bars),
           (SELECT count(*) FROM usable_bars) - (SELECT count(*) FROM current_bars)
       ]) AS n_failed
FROM price_bars
UNION ALL
SELECT 'trade_orders', unnest(['still_open', 'invalid', 'repeated']), count(*),
       unnest([
           count(*) FILTER (close_time = '1/1/0001 12:00:00 AM'),
           count(*) FILTER (close_time IS DISTINCT FROM '1/1/0001 12:00:00 AM') - (SELECT count(*) FROM closed_orders),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_orders))
       ])
FROM trade_orders
UNION ALL
SELECT 'news_articles', unnest(['no_crawl_time', 'no_title', 'repeated', 'late']), count(*),
       unnest([
           count(*) - count(crawled_at),
           count(*) - count(nullif(title, '')),
           count(*) - count(DISTINCT article_id),
           count(*) FILTER (fetched_at > crawled_at + INTERVAL 6 HOUR)
       ])
FROM timed_articles
UNION ALL
SELECT 'interest_hourly', unnest(['unreadable', 'superseded']), count(*),
       unnest([count(*) - count(*) FILTER (readable),
           count(*) FILTER (readable) - (SELECT count(*) FROM hourly_readings)])
FROM (SELECT regexp_full_match(interest, '<1|\d{1,3}(\.0)?') AS readable FROM interest_hourly)
UNION ALL
SELECT 'interest_daily', unnest(['unreadable', 'superseded']), count(*),
       unnest([count(*) - count(*) FILTER (readable),
           count(*) FILTER (readable) - (SELECT count(*) FROM daily_readings)])
FROM (SELECT regexp_full_match(interest, '<1|\d{1,3}(\.0)?') AS readable FROM interest_daily)
