SELECT monitor_id,
       strftime(time_bucket(INTERVAL 15 MINUTE, minute_ts AT TIME ZONE 'UTC'), '%H%M')
           AS quarter_start,
       count(*) AS n_cells, count(DISTINCT cell_date) AS n_days,
       sum(speed_sum) / sum(vehicle_count) AS mean_speed, median(c.mean_speed) AS median_speed,
       avg(jammed::INT) AS jammed_share
FROM cells c
GROUP BY ALL
