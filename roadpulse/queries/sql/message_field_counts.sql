SELECT field.key AS field_name, count(*) AS n_messages,
       count(*) FILTER (field.value IS NULL OR json_type(field.value) = 'NULL') AS n_null,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT received_at, unnest(map_entries(object::JSON::MAP(VARCHAR, JSON))) AS field
    FROM inspected_messages)
GROUP BY ALL
