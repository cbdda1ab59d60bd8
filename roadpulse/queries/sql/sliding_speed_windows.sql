SELECT monitor_id, window_end - INTERVAL 20 SECOND AS window_start, window_end, speed_sum,
       vehicle_count, speed_sum / vehicle_count AS mean_speed
FROM reading_windows
