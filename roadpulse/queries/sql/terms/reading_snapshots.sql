-- The last window of the archive that ends in each minute.
SELECT monitor_id, date_trunc('minute', window_end) AS minute_ts, window_end, speed_sum,
       vehicle_count
FROM reading_windows
QUALIFY row_number() OVER (PARTITION BY monitor_id, minute_ts ORDER BY window_end DESC) = 1
