WITH judged AS (
    SELECT DISTINCT eval_id, target_id, as_of,
           coalesce(accuracy > 0.4 AND NOT isnan(accuracy), false) AS accepted
    FROM model_evaluations),
streaks AS (
    SELECT *, sum(accepted::INT) OVER (PARTITION BY target_id ORDER BY as_of, eval_id) AS streak
    FROM judged)
SELECT eval_id, target_id, as_of, accepted,
       CASE WHEN accepted
            THEN 'model' || target_id || strftime(as_of AT TIME ZONE 'UTC', '_%Y%m%d%H%M%S')
       END AS model_name,
       count(*) FILTER (NOT accepted) OVER (PARTITION BY target_id, streak ORDER BY as_of, eval_id)
           AS failures_in_a_row
FROM streaks
