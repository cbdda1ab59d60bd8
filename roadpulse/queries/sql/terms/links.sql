-- Both directions of every link, and each target with itself.
WITH pairs AS (
    SELECT target_id AS a, unnest(related_ids) AS b FROM monitor_relations
    UNION SELECT target_id, target_id FROM monitor_relations)
SELECT a, b FROM pairs WHERE b IS NOT NULL
UNION SELECT b, a FROM pairs WHERE b IS NOT NULL
