WITH minutes AS (
    SELECT minute_ts, count(*) AS n_monitors, count(*) FILTER (jammed) AS n_jammed,
           avg(jammed::INT) AS jammed_share, sum(speed_sum) / sum(vehicle_count) AS mean_speed
    FROM cells GROUP BY ALL)
SELECT *, sum(n_jammed) OVER w / sum(n_monitors) OVER w AS jammed_share_15min
FROM minutes
WINDOW w AS (ORDER BY minute_ts RANGE BETWEEN INTERVAL 14 MINUTE PRECEDING AND CURRENT ROW)
