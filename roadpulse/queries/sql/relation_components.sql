WITH RECURSIVE reached(monitor_id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT monitor_id, b FROM reached JOIN links ON a = other)
SELECT monitor_id, min(other) AS component_id, count(*) AS component_size
FROM reached
GROUP BY ALL
