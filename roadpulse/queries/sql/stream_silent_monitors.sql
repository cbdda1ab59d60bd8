WITH successive AS (
    SELECT monitor_id, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY monitor_id ORDER BY received_at) AS resumed_at,
           max(received_at) OVER () AS latest
    FROM (SELECT DISTINCT monitor_id, received_at FROM valid_messages))
SELECT * EXCLUDE (latest),
       (epoch_us(coalesce(resumed_at, latest)) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM successive
WHERE silent_seconds > 180
