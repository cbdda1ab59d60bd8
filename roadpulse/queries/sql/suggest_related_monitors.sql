WITH candidates AS (
    SELECT target_id, monitor_id FROM listed
    UNION
    SELECT l.target_id, unnest(r.related_ids)
    FROM listed l JOIN monitor_relations r ON r.target_id = l.monitor_id),
measured AS (
    SELECT target_id, k.monitor_id, count(*) AS n_pairs,
           corr(t.mean_speed, c.mean_speed) AS correlation
    FROM candidates k JOIN target_labels t USING (target_id)
    JOIN cells c ON c.monitor_id = k.monitor_id AND c.minute_ts = label_ts - INTERVAL 1 MINUTE
    WHERE k.monitor_id <> target_id
    GROUP BY ALL
    HAVING n_pairs >= 30 AND count(DISTINCT t.mean_speed) > 1 AND count(DISTINCT c.mean_speed) > 1)
SELECT target_id, (row_number() OVER best_first)::INT AS choice_no, monitor_id, n_pairs, correlation
FROM measured
WINDOW best_first AS (PARTITION BY target_id ORDER BY round(correlation, 6) DESC, monitor_id)
QUALIFY choice_no <= 4
