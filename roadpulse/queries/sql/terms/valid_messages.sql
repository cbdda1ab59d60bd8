-- The messages that are readings.
SELECT * FROM inspected_messages WHERE reason IS NULL
