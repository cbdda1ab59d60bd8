SELECT target_id, label_ts, label, side FROM target_labels
