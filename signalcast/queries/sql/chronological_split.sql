SELECT ticker, hour_ts, row_no,
       CASE WHEN row_no > n - ceil(0.15 * n) THEN 'test' ELSE 'train' END AS split_name,
       abs(label) AS event_label, (label + 3) % 3 AS class_index
FROM (
    SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY hour_ts))::INT AS row_no,
           count(*) OVER (PARTITION BY ticker) AS n
    FROM hourly_price_labels
)
