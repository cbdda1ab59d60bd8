-- The cells of usable targets, with their side in the hashed split.
SELECT target_id, minute_ts AS label_ts, speed_class AS label, mean_speed,
       CASE WHEN ('0x' || md5('11|' || target_id || '|' || epoch(minute_ts)::BIGINT)[1:8])::BIGINT
                 % 100 < 60 THEN 'train' ELSE 'test' END AS side
FROM usable_targets JOIN cells ON monitor_id = target_id
