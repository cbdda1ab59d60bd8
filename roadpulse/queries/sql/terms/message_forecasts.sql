-- The current models' forecasts for each minute after one in which an input sent a message.
WITH due AS (
    SELECT DISTINCT target_id, model_path, minute_ts + INTERVAL 1 MINUTE AS forecast_ts
    FROM current_models JOIN model_slots USING (model_path)
    JOIN message_cells ON monitor_id = input_id),
frames AS (
    SELECT due.*, list(coalesce(mean_speed, -1) ORDER BY minutes_back DESC, pos) AS frame
    FROM due JOIN model_slots USING (model_path)
    LEFT JOIN message_cells
      ON monitor_id = input_id AND minute_ts = forecast_ts - to_minutes(minutes_back)
    GROUP BY ALL),
scored AS (
    SELECT frames.*,
           [coalesce(intercepts[k], 0) + list_dot_product(weights[k], frame)
            FOR k IN range(1, 12)] AS scores
    FROM frames JOIN sound_models USING (model_path))
SELECT target_id, forecast_ts, model_path,
       list_position(scores, list_max(scores)) - 1 AS predicted_class
FROM scored
