-- The targets that are in their own list exactly once.
SELECT target_id, related_ids
FROM monitor_relations
WHERE target_id IN (SELECT target_id FROM model_targets)
  AND len([id FOR id IN related_ids IF id = target_id]) = 1
