-- Every cell of a target as predicted by every sound model that is saved or registered for it.
WITH pairs AS (
    SELECT target_id, model_path FROM saved_models
    UNION SELECT target_id, model_path FROM model_registry),
frames AS (
    SELECT target_id, model_path, own.minute_ts AS label_ts, own.speed_class AS label,
           list(coalesce(c.mean_speed, -1) ORDER BY minutes_back DESC, pos) AS frame
    FROM pairs JOIN cells own ON own.monitor_id = target_id JOIN model_slots USING (model_path)
    LEFT JOIN cells c
      ON c.monitor_id = input_id AND c.minute_ts = own.minute_ts - to_minutes(minutes_back)
    GROUP BY ALL),
scored AS (
    SELECT frames.*,
           [coalesce(intercepts[k], 0) + list_dot_product(weights[k], frame)
            FOR k IN range(1, 12)] AS scores
    FROM frames JOIN sound_models USING (model_path))
SELECT target_id, model_path, label_ts, label,
       list_position(scores, list_max(scores)) - 1 AS prediction,
       1 / list_sum([exp(s - list_max(scores)) FOR s IN scores]) AS probability
FROM scored
