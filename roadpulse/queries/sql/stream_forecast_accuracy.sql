SELECT target_id, time_bucket(INTERVAL 15 MINUTE, minute_ts) AS period_start, count(*) AS n_scored,
       count(*) FILTER (speed_class = predicted_class) AS n_correct,
       n_correct / n_scored AS accuracy, accuracy <= 0.4 AS degraded
FROM message_forecasts JOIN message_cells ON monitor_id = target_id AND minute_ts = forecast_ts
GROUP BY target_id, period_start
