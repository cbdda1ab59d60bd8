SELECT monitor_id, date_trunc('minute', coalesce(sent_at, received_at)) AS minute_ts,
       sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count, avg(speed) AS mean_speed
FROM valid_messages
WHERE sent_at IS NULL OR abs(epoch_us(received_at) - epoch_us(sent_at)) <= 30000000
GROUP BY ALL
