WITH commonest AS (
    SELECT target_id, label AS majority_class
    FROM target_labels
    GROUP BY target_id, label
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY count(*) DESC, label) = 1)
SELECT target_id, count(*) AS n_examples, majority_class,
       count(*) FILTER (label = majority_class) / count(*) AS majority_accuracy,
       count(*) FILTER (label = m.speed_class) / count(*) AS persistence_accuracy,
       count(*) FILTER (label = d.speed_class) / count(*) AS yesterday_accuracy
FROM target_labels JOIN commonest USING (target_id)
LEFT JOIN cells m ON m.monitor_id = target_id AND m.minute_ts = label_ts - INTERVAL 1 MINUTE
LEFT JOIN cells d ON d.monitor_id = target_id AND d.minute_ts = label_ts - INTERVAL 24 HOUR
GROUP BY ALL
