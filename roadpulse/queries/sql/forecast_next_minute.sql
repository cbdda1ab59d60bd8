WITH due AS (
    SELECT target_id, (SELECT max(minute_ts) FROM cells) + INTERVAL 1 MINUTE AS forecast_ts,
           model_path
    FROM current_models),
frames AS (
    SELECT due.*, list(coalesce(mean_speed, -1) ORDER BY minutes_back DESC, pos) AS frame,
           (count(*) - count(mean_speed))::INT AS n_missing
    FROM due JOIN model_slots USING (model_path)
    LEFT JOIN cells ON monitor_id = input_id AND minute_ts = forecast_ts - to_minutes(minutes_back)
    GROUP BY ALL),
scored AS (
    SELECT frames.*,
           [coalesce(intercepts[k], 0) + list_dot_product(weights[k], frame)
            FOR k IN range(1, 12)] AS scores
    FROM frames JOIN sound_models USING (model_path))
SELECT target_id, forecast_ts, model_path,
       list_position(scores, list_max(scores)) - 1 AS predicted_class,
       predicted_class <= 1 AS congested, n_missing
FROM scored
