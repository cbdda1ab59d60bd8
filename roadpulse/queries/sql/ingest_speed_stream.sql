WITH written AS (
    SELECT strftime(minute_ts AT TIME ZONE 'UTC', '%Y%m%d_') || monitor_id AS hash_key,
           strftime(minute_ts AT TIME ZONE 'UTC', '%H%M') AS hash_field,
           speed_sum || '_' || vehicle_count AS hash_value
    FROM message_cells)
SELECT *, 'stream' AS origin FROM written
UNION
SELECT *, 'store' FROM packed_cells ANTI JOIN written USING (hash_key, hash_field)
