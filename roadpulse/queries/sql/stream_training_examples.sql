SELECT target_id, own.minute_ts AS label_ts, own.speed_class AS label,
       list(coalesce(c.mean_speed, -1) ORDER BY slot) AS features
FROM slots s JOIN message_cells own ON own.monitor_id = target_id
LEFT JOIN message_cells c
  ON c.monitor_id = s.monitor_id AND c.minute_ts = own.minute_ts - to_minutes(minutes_back)
GROUP BY ALL
