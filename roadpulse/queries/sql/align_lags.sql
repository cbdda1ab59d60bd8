SELECT target_id, label_ts, slot, monitor_id,
       label_ts - to_minutes(minutes_back) AS minute_ts, speed
FROM example_slots
WHERE label_ts >= (SELECT max(minute_ts) FROM cells) - INTERVAL 57 MINUTE
