-- Every cell of a target as predicted by its current model.
SELECT * FROM predictions SEMI JOIN current_entries USING (target_id, model_path)
