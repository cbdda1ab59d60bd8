WITH outages AS (
    SELECT target_id, model_path, unnest(list_distinct(input_ids)) AS silent_id
    FROM current_models),
frames AS (
    SELECT target_id, model_path, silent_id, own.minute_ts AS label_ts,
           list(if(input_id = silent_id, -1, coalesce(c.mean_speed, -1))
                ORDER BY minutes_back DESC, pos) AS frame
    FROM outages JOIN cells own ON own.monitor_id = target_id JOIN model_slots USING (model_path)
    LEFT JOIN cells c
      ON c.monitor_id = input_id AND c.minute_ts = own.minute_ts - to_minutes(minutes_back)
    GROUP BY ALL),
deprived AS (
    SELECT frames.*,
           [coalesce(intercepts[k], 0) + list_dot_product(weights[k], frame)
            FOR k IN range(1, 12)] AS scores,
           list_position(scores, list_max(scores)) - 1 AS guess
    FROM frames JOIN sound_models USING (model_path))
SELECT target_id, silent_id AS monitor_id, count(label) AS n_scored,
       count(*) FILTER (prediction = label) AS n_correct,
       count(*) FILTER (guess = label) AS n_correct_without,
       count(*) FILTER (guess != prediction) AS n_changed,
       (n_correct - n_correct_without) / nullif(n_scored, 0) AS accuracy_drop
FROM outages
LEFT JOIN (deprived JOIN current_predictions USING (target_id, label_ts))
    USING (target_id, silent_id)
GROUP BY target_id, silent_id
