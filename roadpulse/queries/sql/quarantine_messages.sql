SELECT message_id, received_at, payload, reason FROM inspected_messages WHERE reason IS NOT NULL
