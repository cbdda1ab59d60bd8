SELECT target_id, label_ts, label, features, n_missing FROM examples
