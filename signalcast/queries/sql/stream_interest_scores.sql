SELECT geo, keyword, hour_ts, score FROM normalize_interest JOIN hourly_readings USING (geo, keyword, hour_ts)
