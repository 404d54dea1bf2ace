-- Per ticker and time, the delivered bar that landed last.
SELECT ticker, bar_ts, close_price
FROM scan_price_files JOIN landed_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
