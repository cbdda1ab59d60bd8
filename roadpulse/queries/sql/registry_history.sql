WITH standing AS (
    SELECT * FROM model_registry
    QUALIFY row_number() OVER (PARTITION BY target_id, as_of ORDER BY entry_id DESC) = 1)
SELECT target_id, as_of AS valid_from, lead(as_of) OVER w AS valid_to,
       (row_number() OVER w)::INT AS version_no, model_path, accuracy,
       coalesce(accuracy < lag(accuracy) OVER w AND NOT isnan(lag(accuracy) OVER w), false)
           AS is_downgrade
FROM standing
WINDOW w AS (PARTITION BY target_id ORDER BY as_of)
