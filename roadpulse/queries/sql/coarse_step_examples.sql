WITH buckets AS (
    SELECT monitor_id, time_bucket(INTERVAL 5 MINUTE, ts) AS start, sum(speed) / count(*) AS speed
    FROM readings GROUP BY ALL)
SELECT target_id, own.start AS label_ts, least(floor(own.speed / 10), 10)::INT AS label,
       list(coalesce(b.speed, -1) ORDER BY back DESC, pos) AS features
FROM (SELECT *, unnest([30, 25, 20, 15, 10, 5]) AS back FROM listed) l
JOIN buckets own ON own.monitor_id = target_id
LEFT JOIN buckets b ON b.monitor_id = l.monitor_id AND b.start = own.start - to_minutes(back)
GROUP BY ALL
