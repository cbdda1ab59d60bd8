SELECT monitor_id, minute_ts, window_end, speed_sum, vehicle_count FROM message_cells
