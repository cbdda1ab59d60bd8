WITH onsets AS (
    SELECT c.monitor_id, epoch(c.minute_ts) / 60 AS minute
    FROM cells c JOIN cells p
      ON p.monitor_id = c.monitor_id AND p.minute_ts = c.minute_ts - INTERVAL 1 MINUTE
    WHERE c.jammed AND NOT p.jammed),
leads AS (
    SELECT target_id, l.monitor_id, o.minute, min(t.minute - o.minute) AS lead_minutes
    FROM listed l
    LEFT JOIN onsets o ON o.monitor_id = l.monitor_id
    LEFT JOIN onsets t ON t.monitor_id = target_id AND t.minute - o.minute BETWEEN 1 AND 3
    WHERE l.monitor_id <> target_id
    GROUP BY ALL)
SELECT target_id, monitor_id, count(minute) AS n_onsets, count(lead_minutes) AS n_followed,
       avg(lead_minutes) AS mean_lead_minutes
FROM leads
GROUP BY ALL
