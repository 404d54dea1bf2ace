-- The readable lines of the delivered daily interest files.
SELECT file_id, landed_at, line_no, path[3] AS geo, path[4] AS keyword,
       try_cast(split_part(line, ',', 1) AS DATE) AS day_date,
       coalesce(try_cast(split_part(line, ',', 2) AS INT), 0) AS interest
FROM landed_lines
WHERE feed = 'daily' AND len(path) = 5 AND path[5] = 'multiTimeline.csv' AND filled_no > 2 AND day_date IS NOT NULL
  AND regexp_full_match(line, '\d{4}-\d\d-\d\d,(<1|\d{1,3}(\.0)?)')
