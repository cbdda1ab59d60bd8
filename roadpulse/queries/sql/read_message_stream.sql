SELECT message_id, sent_at, received_at, payload FROM speed_messages
