-- The newest usable write of each uploaded window, unless it is empty.
SELECT monitor_id, window_end, speed_sum, vehicle_count
FROM (
    SELECT *
    FROM window_totals
    WHERE monitor_id <> '' AND window_end IS NOT NULL AND speed_sum >= 0 AND vehicle_count >= 0
    QUALIFY row_number() OVER (PARTITION BY monitor_id, window_end ORDER BY write_seq DESC) = 1)
WHERE vehicle_count > 0
