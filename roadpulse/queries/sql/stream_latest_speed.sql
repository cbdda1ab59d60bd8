SELECT monitor_id, message_id AS last_message_id, received_at AS last_received_at,
       speed AS last_speed, count(*) OVER monitor AS n_messages,
       avg(speed) OVER monitor AS mean_speed
FROM valid_messages
WINDOW monitor AS (PARTITION BY monitor_id)
QUALIFY row_number() OVER (monitor ORDER BY received_at DESC, message_id DESC) = 1
