SELECT monitor_id, minute_ts, speed_sum, vehicle_count
FROM cells SEMI JOIN listed USING (monitor_id)
WHERE cell_date = (SELECT max(cell_date) FROM cells)
