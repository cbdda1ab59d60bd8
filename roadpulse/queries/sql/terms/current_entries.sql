-- The registry entry that stands for each target.
SELECT *
FROM model_registry
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY as_of DESC, entry_id DESC) = 1
