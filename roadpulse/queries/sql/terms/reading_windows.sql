-- The 20-second windows of the archive.
SELECT monitor_id, window_end, sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(unnest([10, 20])) AS window_end
    FROM readings)
GROUP BY ALL
