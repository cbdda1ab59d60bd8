WITH in_force AS (
    SELECT monitor_id AS target_id, cell_date, minute_ts AS label_ts, model_path
    FROM cells LEFT JOIN model_registry e ON e.target_id = monitor_id AND as_of < minute_ts
    WHERE monitor_id IN (SELECT target_id FROM model_registry)
    QUALIFY row_number() OVER (
        PARTITION BY monitor_id, minute_ts ORDER BY as_of DESC, entry_id DESC) = 1)
SELECT target_id, cell_date, count(*) AS n_cells, count(label) AS n_served,
       count(*) FILTER (label = prediction) AS n_correct,
       n_correct / nullif(n_served, 0) AS accuracy
FROM in_force LEFT JOIN predictions USING (target_id, label_ts, model_path)
GROUP BY target_id, cell_date
