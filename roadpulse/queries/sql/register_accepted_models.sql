WITH candidates AS (
    SELECT target_id, as_of, model_path, accuracy, 'registry' AS origin, entry_id AS id
    FROM model_registry
    UNION ALL
    SELECT target_id, as_of,
           '/roads/models/model' || target_id
               || strftime(as_of AT TIME ZONE 'UTC', '_%Y%m%d%H%M%S'),
           accuracy, 'evaluation', eval_id
    FROM model_evaluations
    WHERE accuracy > 0.4 AND NOT isnan(accuracy))
SELECT * EXCLUDE (id)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY as_of DESC, origin, id DESC) = 1
