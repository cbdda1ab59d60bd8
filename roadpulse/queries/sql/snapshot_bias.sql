WITH minutes AS (
    SELECT monitor_id, date_trunc('minute', ts) AS minute_ts, sum(speed) / count(*) AS whole
    FROM readings GROUP BY ALL),
paired AS (
    SELECT monitor_id, whole, speed_sum / vehicle_count AS part
    FROM minutes FULL JOIN reading_snapshots USING (monitor_id, minute_ts))
SELECT monitor_id, count(whole + part) AS n_compared,
       count(*) FILTER (whole IS NULL) AS n_snapshot_only,
       count(*) FILTER (part IS NULL) AS n_full_only,
       count(whole + part) FILTER (least(floor(whole / 10), 10) <> least(floor(part / 10), 10))
           AS n_class_changes,
       avg(abs(whole - part)) AS mean_abs_error
FROM paired
GROUP BY ALL
