-- Valid archived readings.
SELECT * FROM speed_readings WHERE monitor_id <> '' AND ts IS NOT NULL AND speed >= 0
