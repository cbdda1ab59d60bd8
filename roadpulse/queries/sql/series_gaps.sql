WITH gaps AS (
    SELECT monitor_id, minute_ts + INTERVAL 1 MINUTE AS gap_start,
           lead(minute_ts) OVER (PARTITION BY monitor_id ORDER BY minute_ts) - INTERVAL 1 MINUTE
               AS gap_end
    FROM cells
    QUALIFY gap_end >= gap_start)
SELECT gaps.*, ((epoch(gap_end) - epoch(gap_start)) / 60 + 1)::BIGINT AS missing_minutes,
       count(*) AS live_minutes
FROM gaps JOIN (SELECT DISTINCT minute_ts FROM cells) ON minute_ts BETWEEN gap_start AND gap_end
GROUP BY ALL
HAVING live_minutes >= 3
