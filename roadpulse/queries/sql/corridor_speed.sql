SELECT target_id, minute_ts, count(*)::INT AS n_reporting, sum(jammed::INT)::INT AS n_jammed,
       sum(speed_sum) / sum(vehicle_count) AS mean_speed, min(c.mean_speed) AS slowest_speed,
       first(monitor_id ORDER BY c.mean_speed, monitor_id) AS slowest_monitor_id
FROM (SELECT DISTINCT target_id, monitor_id FROM listed) JOIN cells c USING (monitor_id)
GROUP BY ALL
