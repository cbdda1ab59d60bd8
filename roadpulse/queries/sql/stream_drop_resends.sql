SELECT monitor_id, coalesce(sent_at, received_at) AS ts, speed
FROM valid_messages
QUALIFY sent_at IS NULL OR row_number() OVER (PARTITION BY sent_at, payload) = 1
