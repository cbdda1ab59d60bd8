WITH steps AS (
    SELECT *, lead(mean_speed) OVER w AS next_speed,
           ((epoch(lead(minute_ts) OVER w) - epoch(minute_ts)) / 60)::BIGINT AS span
    FROM cells
    WINDOW w AS (PARTITION BY monitor_id ORDER BY minute_ts))
SELECT monitor_id, minute_ts, mean_speed, false AS is_filled FROM cells
UNION ALL
SELECT monitor_id, minute_ts + to_minutes(k),
       mean_speed + (next_speed - mean_speed) * k / span, true
FROM (SELECT *, unnest(range(1, span)) AS k FROM steps WHERE span <= 4)
