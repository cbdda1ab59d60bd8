WITH uploaded AS (
    SELECT *, date_trunc('minute', window_end) AS minute_ts
    FROM standing_windows
    QUALIFY row_number() OVER (PARTITION BY monitor_id, minute_ts ORDER BY window_end DESC) = 1)
SELECT monitor_id, minute_ts, coalesce(u.speed_sum, c.speed_sum) AS speed_sum,
       coalesce(u.vehicle_count, c.vehicle_count) AS vehicle_count, window_end,
       CASE WHEN u.speed_sum IS NULL THEN 'kept'
            WHEN c.speed_sum IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM cells c FULL JOIN uploaded u USING (monitor_id, minute_ts)
