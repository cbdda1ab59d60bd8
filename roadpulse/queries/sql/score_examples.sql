SELECT target_id, label_ts, label, prediction, probability FROM current_predictions
