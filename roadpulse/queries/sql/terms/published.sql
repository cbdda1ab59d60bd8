-- The valid readings in the wire format.
SELECT ts AS sent_at,
       json_object(
           'monitor_id', lpad(monitor_id, greatest(length(monitor_id), 4)::INT, '0'),
           'speed', printf('%03d', speed))::VARCHAR AS payload
FROM readings
