SELECT grain, monitor_id, to_timestamp(floor(epoch(ts) / length) * length) AS period_start,
       sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count, min(speed) AS min_speed,
       max(speed) AS max_speed, avg(speed) AS mean_speed,
       count(DISTINCT date_trunc('minute', ts)) AS n_minutes
FROM (
    SELECT *, unnest(['5min', 'hour', 'day']) AS grain, unnest([300, 3600, 86400]) AS length
    FROM readings)
GROUP BY ALL
