WITH quartered AS (SELECT *, floor(epoch(minute_ts) / 900) % 96 AS quarter FROM cells)
SELECT monitor_id, c.minute_ts, c.mean_speed,
       sum(h.speed_sum) / sum(h.vehicle_count) AS usual_speed, count(*) AS n_history
FROM quartered c JOIN quartered h USING (monitor_id, quarter)
WHERE h.cell_date < c.cell_date
GROUP BY ALL
HAVING c.mean_speed < usual_speed / 2
