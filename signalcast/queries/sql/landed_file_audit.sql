WITH loaded AS (
    SELECT file_id, count(*) AS n FROM (
        SELECT file_id FROM scan_price_files UNION ALL SELECT file_id FROM scan_order_files
        UNION ALL SELECT file_id FROM scan_hourly_interest_files UNION ALL SELECT file_id FROM scan_daily_interest_files
        UNION ALL SELECT file_id FROM scan_keyword_files UNION ALL SELECT file_id FROM landed_articles
    ) GROUP BY file_id
), described AS (
    SELECT *, string_split(file_path, '/') AS path, coalesce(first_line, '') AS header
    FROM landed_files
    LEFT JOIN (SELECT file_id, first_line, count(*) AS n_lines FROM landed_lines GROUP BY ALL) USING (file_id)
    LEFT JOIN loaded USING (file_id)
), judged AS (
    SELECT *, CASE
        WHEN feed = 'prices' THEN string_split(header, ',') @> ['<TICKER>', '<DTYYYYMMDD>', '<TIME>', '<CLOSE>']
        WHEN feed = 'orders' AND ends_with(path[-1], ' Orders.csv')
            THEN string_split(header, ';') @> ['Order', 'Command', 'Volume', 'OpenTime', 'CloseTime']
        WHEN feed = 'news' AND (path[-1] GLOB 'merged*.json'
                OR path[-1] GLOB 'News_?*_????-??-??_??_??_??.json'
                AND try_strptime(path[-1][-24:-6], '%Y-%m-%d_%H_%M_%S') IS NOT NULL)
            THEN json_valid(file_text) AND regexp_matches(file_text, '^\s*\[')
        WHEN feed = 'keywords' OR feed = 'hourly' AND len(path) = 4 AND ends_with(path[4], '.csv')
            OR feed = 'daily' AND len(path) = 5 AND path[5] = 'multiTimeline.csv' THEN true
        END AS readable
    FROM described
)
SELECT file_id, feed, CASE WHEN readable THEN 'ok' WHEN NOT readable THEN 'broken' ELSE 'ignored' END AS verdict,
       CASE WHEN readable THEN coalesce(n, 0) ELSE 0 END AS n_rows,
       CASE WHEN readable AND feed IN ('prices', 'orders', 'hourly', 'daily')
            THEN greatest(n_lines - CASE feed WHEN 'daily' THEN 2 ELSE 1 END, 0) - n_rows ELSE 0 END AS n_rejected
FROM judged
