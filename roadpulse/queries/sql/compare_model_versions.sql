WITH recent AS (
    SELECT * FROM predictions
    WHERE label_ts > (SELECT max(minute_ts) FROM cells) - INTERVAL 24 HOUR),
counts AS (
    SELECT model_path, target_id, as_of, count(label) AS n_scored,
           count(*) FILTER (label = prediction) AS n_correct
    FROM sound_models LEFT JOIN recent USING (model_path, target_id)
    GROUP BY ALL)
SELECT model_path, target_id, n_scored, n_correct, n_correct / nullif(n_scored, 0) AS accuracy,
       (row_number() OVER (
           PARTITION BY target_id ORDER BY n_correct DESC, counts.as_of DESC, model_path))::INT
           AS version_rank,
       entry_id IS NOT NULL AS is_current
FROM counts LEFT JOIN current_entries USING (model_path, target_id)
