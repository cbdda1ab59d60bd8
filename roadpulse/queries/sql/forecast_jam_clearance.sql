WITH aged AS (
    SELECT *, date_diff('minute', episode_start, minute_ts) + 1 AS age FROM jammed_cells),
stays AS (
    SELECT age, avg(later.jammed::INT) AS stay
    FROM aged JOIN cells later
      ON later.monitor_id = aged.monitor_id AND later.minute_ts = aged.minute_ts + INTERVAL 1 MINUTE
    GROUP BY age),
chances AS (
    SELECT monitor_id, aged.age AS age_minutes, stays.age - aged.age + 1 AS k,
           1 - product(stay) OVER (PARTITION BY monitor_id ORDER BY stays.age) AS chance
    FROM aged LEFT JOIN stays ON stays.age >= aged.age
    WHERE minute_ts = (SELECT max(minute_ts) FROM cells))
SELECT monitor_id, age_minutes,
       coalesce(max(chance) FILTER (k <= 5), 0) AS clear_in_5,
       coalesce(max(chance) FILTER (k <= 15), 0) AS clear_in_15,
       min(k) FILTER (round(chance, 9) >= 0.5) AS minutes_to_clear
FROM chances
GROUP BY ALL
