WITH counts AS (
    SELECT target_id, label, count(label_ts) AS n_history,
           count(*) FILTER (label_ts >= (SELECT max(minute_ts) FROM cells) - INTERVAL 57 MINUTE)
               AS n_recent
    FROM (SELECT target_id, unnest(range(11))::INT AS label FROM usable_targets)
    LEFT JOIN target_labels USING (target_id, label)
    GROUP BY target_id, label)
SELECT *, n_history / nullif(sum(n_history) OVER (PARTITION BY target_id), 0) AS share_history,
       n_recent / nullif(sum(n_recent) OVER (PARTITION BY target_id), 0) AS share_recent
FROM counts
