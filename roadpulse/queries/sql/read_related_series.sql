SELECT target_id, pos, minute_ts, monitor_id, speed_sum, vehicle_count, mean_speed
FROM listed JOIN cells USING (monitor_id)
WHERE cell_date = (SELECT max(cell_date) FROM cells)
