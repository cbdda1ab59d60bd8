-- The jammed cells, each with the first minute of its episode.
SELECT *, min(minute_ts) OVER (PARTITION BY monitor_id, run) AS episode_start
FROM (
    SELECT *, epoch(minute_ts) / 60
                  - row_number() OVER (PARTITION BY monitor_id ORDER BY minute_ts) AS run
    FROM cells WHERE jammed)
