SELECT m.target_id, m.model_path, count(label) AS n_scored,
       count(*) FILTER (label = prediction) AS n_correct,
       n_correct / nullif(n_scored, 0) AS accuracy, accuracy <= 0.4 AS needs_retraining
FROM current_models m
LEFT JOIN current_predictions p ON p.target_id = m.target_id AND label_ts > as_of
GROUP BY m.target_id, m.model_path
