SELECT monitor_id, episode_start AS first_minute, max(minute_ts) AS last_minute,
       count(*) AS n_minutes, min(mean_speed) AS lowest_speed,
       sum(speed_sum) / sum(vehicle_count) AS mean_speed
FROM jammed_cells
GROUP BY ALL
