SELECT message_id, monitor_id, coalesce(sent_at, received_at) AS ts, speed FROM valid_messages
