-- The model that serves each target.
SELECT e.target_id, m.* EXCLUDE (target_id)
FROM current_entries e JOIN sound_models m USING (model_path)
