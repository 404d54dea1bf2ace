SELECT hour_ts, keyword, count(*) AS n FROM keyword_mentions GROUP BY ALL
