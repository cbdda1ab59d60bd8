WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY episode_start, monitor_id) AS episode FROM jammed_cells),
touches AS (
    SELECT DISTINCT x.episode AS one, y.episode AS other
    FROM numbered x JOIN links ON a = x.monitor_id
    JOIN numbered y ON y.monitor_id = b AND y.minute_ts = x.minute_ts),
reached(origin, episode) AS (
    SELECT episode, episode FROM numbered
    UNION
    SELECT origin, other FROM reached JOIN touches ON one = episode WHERE other > origin)
SELECT first(monitor_id ORDER BY minute_ts, monitor_id) AS origin_monitor_id,
       min(minute_ts) AS first_minute, max(minute_ts) AS last_minute, count(*) AS n_cells,
       count(DISTINCT monitor_id) AS n_monitors
FROM numbered JOIN (SELECT episode, min(origin) AS origin FROM reached GROUP BY ALL) USING (episode)
GROUP BY origin
