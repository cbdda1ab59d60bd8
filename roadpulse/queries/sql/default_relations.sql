WITH around AS (
    SELECT monitor_id AS target_id, try_cast(monitor_id AS BIGINT) + unnest([-2, -1, 0, 1, 2]) AS n
    FROM (SELECT DISTINCT monitor_id FROM cells)
    WHERE regexp_full_match(monitor_id, '[0-9]{4}|[1-9][0-9]{4,17}'))
SELECT target_id, (row_number() OVER (PARTITION BY target_id ORDER BY n) - 1)::INT AS pos,
       printf('%04d', n) AS monitor_id,
       printf('%04d', n) IN (SELECT c.monitor_id FROM cells c) AS has_cells
FROM around
WHERE n >= 0
