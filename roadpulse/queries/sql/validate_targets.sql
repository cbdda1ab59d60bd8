WITH targets AS (
    SELECT DISTINCT target_id, coalesce(related_ids, []) AS ids
    FROM model_targets LEFT JOIN monitor_relations USING (target_id)
    WHERE target_id IS NOT NULL),
counts AS (
    SELECT target_id, count(*) FILTER (id = target_id) AS n_own,
           count(*) FILTER (id IS NULL OR id NOT IN (SELECT monitor_id FROM cells)) AS n_silent
    FROM (SELECT target_id, unnest(ids) AS id FROM targets)
    GROUP BY target_id)
SELECT target_id,
       CASE WHEN len(ids) = 0 THEN 'no_list'
            WHEN n_own = 0 THEN 'not_in_own_list'
            WHEN n_own > 1 THEN 'repeated_in_own_list'
            ELSE 'ok' END AS status,
       len(ids)::INT AS n_related, coalesce(n_silent, 0)::INT AS n_silent
FROM targets LEFT JOIN counts USING (target_id)
