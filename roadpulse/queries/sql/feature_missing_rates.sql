SELECT target_id, slot, monitor_id, minutes_back, count(*) AS n_examples,
       count(*) - count(speed) AS n_missing, 1 - count(speed) / count(*) AS missing_rate,
       avg(speed) AS mean_value, stddev_samp(speed) AS stddev_value
FROM example_slots
GROUP BY ALL
