SELECT target_id, s.pos, s.minutes_back, s.monitor_id, count(speed) AS n_pairs,
       CASE WHEN count(DISTINCT speed) > 1 AND count(DISTINCT mean_speed) > 1
            THEN corr(mean_speed, speed) END AS correlation
FROM slots s
LEFT JOIN (SELECT * FROM example_slots WHERE speed IS NOT NULL) USING (target_id, slot)
WHERE s.monitor_id IS NOT NULL
GROUP BY ALL
