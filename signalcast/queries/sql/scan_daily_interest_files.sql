SELECT file_id, geo, keyword, day_date, interest FROM landed_daily_lines
