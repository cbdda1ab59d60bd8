-- The examples of the whole history.
SELECT target_id, label_ts, label, mean_speed, side,
       list(coalesce(speed, -1) ORDER BY slot) AS features,
       (count(*) - count(speed))::INT AS n_missing
FROM example_slots
GROUP BY ALL
