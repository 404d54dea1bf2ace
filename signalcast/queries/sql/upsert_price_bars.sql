SELECT ticker, bar_ts, coalesce(landed.close_price, stored.close_price) AS close_price,
       CASE WHEN stored.close_price IS NULL THEN 'inserted'
            WHEN landed.close_price <> stored.close_price THEN 'updated' ELSE 'kept' END AS change_kind
FROM current_bars stored
FULL JOIN (
    SELECT ticker, bar_ts, close_price FROM scan_price_files JOIN landed_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
) landed USING (ticker, bar_ts)
