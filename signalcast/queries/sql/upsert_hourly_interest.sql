SELECT geo, keyword, hour_ts, coalesce(landed.interest, stored.interest) AS interest, file_id AS source_file_id
FROM hourly_readings stored
FULL JOIN (
    SELECT * FROM scan_hourly_interest_files JOIN landed_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY geo, keyword, hour_ts ORDER BY landed_at DESC, file_id DESC,
        line_no DESC) = 1
) landed USING (geo, keyword, hour_ts)
