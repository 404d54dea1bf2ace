SELECT file_id, lower(line) AS keyword, min(line_no) AS line_no FROM landed_lines WHERE feed = 'keywords' GROUP BY ALL
