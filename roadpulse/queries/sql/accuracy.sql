SELECT target_id, count(*) AS n_scored, count(*) FILTER (label = prediction) AS n_correct,
       n_correct / n_scored AS accuracy
FROM current_predictions
GROUP BY target_id
