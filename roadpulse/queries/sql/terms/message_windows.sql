-- The 20-second windows of the messages, by the collector's clock.
SELECT monitor_id, window_end, sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
FROM (
    SELECT monitor_id, speed,
           time_bucket(INTERVAL 10 SECOND, received_at) + to_seconds(unnest([10, 20])) AS window_end
    FROM valid_messages)
GROUP BY ALL
