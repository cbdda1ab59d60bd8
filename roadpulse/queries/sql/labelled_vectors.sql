SELECT target_id, label_ts, label::DOUBLE AS label, features
FROM examples
WHERE label_ts >= (SELECT max(minute_ts) FROM cells) - INTERVAL 57 MINUTE
