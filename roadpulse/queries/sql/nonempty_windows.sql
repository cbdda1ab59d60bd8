SELECT monitor_id, window_end, speed_sum, vehicle_count FROM standing_windows
