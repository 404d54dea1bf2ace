WITH headlines AS (
    SELECT title, crawled_at FROM scan_article_files
    UNION ALL
    SELECT title, make_timestamp(epoch_us(try_cast(crawled AS TIMESTAMPTZ))) FROM merge_article_batches
    WHERE regexp_full_match(crawled, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
), signals (source_name, owner_name, hour_ts, signal_name, signal_value) AS (
    SELECT 'price', ticker, bar_ts, 'close_price', close_price FROM landed_bars
    WHERE bar_ts = date_trunc('hour', bar_ts)
    UNION ALL SELECT 'volume', pair, hour_ts, 'volume_buy', volume_buy FROM landed_volume
    UNION ALL SELECT 'volume', pair, hour_ts, 'volume_sell', volume_sell FROM landed_volume
    UNION ALL SELECT 'interest', geo, hour_ts, keyword || '_score', score FROM landed_scores
    UNION ALL SELECT 'news', 'all', date_trunc('hour', crawled_at) + INTERVAL 1 HOUR, keyword, count(*)
    FROM headlines JOIN keyword_list ON contains(lower(title), keyword) GROUP BY ALL
)
SELECT * FROM signals WHERE signal_value IS NOT NULL AND hour_ts IS NOT NULL
