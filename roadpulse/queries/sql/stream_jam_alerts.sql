WITH decisive AS (
    SELECT monitor_id, date_trunc('minute', received_at) AS minute_ts,
           CASE WHEN sum(speed) <= 15 * count(*) THEN 'jam'
                WHEN sum(speed) >= 30 * count(*) THEN 'clear' END AS alert,
           avg(speed) AS mean_speed
    FROM valid_messages
    GROUP BY ALL
    HAVING alert IS NOT NULL)
SELECT *
FROM decisive
QUALIFY alert <> lag(alert, 1, 'clear') OVER (PARTITION BY monitor_id ORDER BY minute_ts)
