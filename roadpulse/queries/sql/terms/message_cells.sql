-- The last window of the messages that ends in each minute.
SELECT *, date_trunc('minute', window_end) AS minute_ts, speed_sum / vehicle_count AS mean_speed,
       least(floor(speed_sum / vehicle_count / 10), 10)::INT AS speed_class
FROM message_windows
QUALIFY row_number() OVER (PARTITION BY monitor_id, minute_ts ORDER BY window_end DESC) = 1
