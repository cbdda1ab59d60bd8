SELECT monitor_id, date_trunc('minute', ts) AS minute_ts, sum(speed)::BIGINT AS speed_sum,
       count(*) AS vehicle_count, avg(speed) AS mean_speed,
       least(sum(speed) // (10 * count(*)), 10)::INT AS speed_class
FROM readings
GROUP BY ALL
