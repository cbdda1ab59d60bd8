SELECT monitor_id, minute_ts, cell_date, speed_sum, vehicle_count, mean_speed, speed_class
FROM cells
