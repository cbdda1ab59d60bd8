-- The well-formed rows of the dump, each once.
SELECT hash_key[10:] AS monitor_id,
       try_strptime(hash_key[1:8], '%Y%m%d')::DATE AS cell_date,
       try_strptime(hash_key[1:8] || hash_field, '%Y%m%d%H%M') AT TIME ZONE 'UTC' AS minute_ts,
       try_cast(split_part(hash_value, '_', 1) AS BIGINT) AS speed_sum,
       try_cast(split_part(hash_value, '_', 2) AS BIGINT) AS vehicle_count,
       speed_sum / vehicle_count AS mean_speed,
       least(floor(mean_speed / 10), 10)::INT AS speed_class,
       mean_speed <= 15 AS jammed
FROM inspected_cells
WHERE reason IS NULL
