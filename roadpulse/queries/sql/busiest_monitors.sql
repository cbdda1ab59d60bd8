SELECT monitor_id, n AS est_messages, n / total AS est_share, total AS total_messages
FROM (
    SELECT monitor_id, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
    FROM valid_messages GROUP BY monitor_id)
WHERE n * 200 >= total
