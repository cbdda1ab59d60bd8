-- Every slot of every example, with a null speed where it is absent.
SELECT wanted.*, c.mean_speed AS speed
FROM (SELECT * FROM target_labels JOIN slots USING (target_id)) wanted
LEFT JOIN cells c
  ON c.monitor_id = wanted.monitor_id AND c.minute_ts = label_ts - to_minutes(minutes_back)
