SELECT file_id, line_no, path[3] AS geo, left(path[4], -4) AS keyword,
       try_strptime(split_part(line, ',', 1), '%Y-%m-%d %H:%M:%S') AS hour_ts,
       coalesce(try_cast(split_part(line, ',', 2) AS INT), 0) AS interest
FROM landed_lines
WHERE feed = 'hourly' AND len(path) = 4 AND ends_with(path[4], '.csv') AND filled_no > 1 AND hour_ts IS NOT NULL
  AND regexp_full_match(line, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,(<1|\d{1,3}(\.0)?),[^,]*')
