WITH counts AS (
    SELECT a.monitor_id, a.speed_class AS from_class, b.speed_class AS to_class,
           count(*) AS n_transitions
    FROM cells a JOIN cells b
      ON b.monitor_id = a.monitor_id AND b.minute_ts = a.minute_ts + INTERVAL 1 MINUTE
    GROUP BY ALL)
SELECT *,
       n_transitions / sum(n_transitions) OVER (PARTITION BY monitor_id, from_class) AS probability
FROM counts
