WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY label_ts)
                  <= 3 * count(*) OVER (PARTITION BY target_id) // 5 AS trains
    FROM target_labels)
SELECT target_id, label_ts, label,
       CASE WHEN trains THEN 'train'
            WHEN label_ts - INTERVAL 3 MINUTE
                 <= max(label_ts) FILTER (trains) OVER (PARTITION BY target_id) THEN 'gap'
            ELSE 'test' END AS side
FROM ranked
