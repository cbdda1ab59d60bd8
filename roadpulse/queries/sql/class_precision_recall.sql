SELECT target_id, speed_class, count(*) FILTER (label = speed_class) AS n_actual,
       count(*) FILTER (prediction = speed_class) AS n_predicted,
       count(*) FILTER (label = prediction) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS precision_score,
       n_correct / nullif(n_actual, 0) AS recall_score,
       2 * n_correct / (n_actual + n_predicted) AS f1_score
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS speed_class FROM current_predictions)
GROUP BY target_id, speed_class
