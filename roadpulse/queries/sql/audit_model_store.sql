SELECT model_path, count(entry_id) AS n_entries,
       model_path IN (SELECT model_path FROM current_entries) AS is_current,
       CASE WHEN model_path NOT IN (SELECT model_path FROM saved_models) THEN 'missing'
            WHEN model_path NOT IN (SELECT model_path FROM sound_models) THEN 'unsound'
            WHEN count(entry_id) = 0 THEN 'unregistered'
            WHEN model_path IN (SELECT model_path FROM current_entries) THEN 'serving'
            ELSE 'superseded' END AS status
FROM (SELECT model_path, entry_id FROM saved_models FULL JOIN model_registry USING (model_path))
GROUP BY model_path
