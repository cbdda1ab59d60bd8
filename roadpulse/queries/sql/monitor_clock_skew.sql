WITH objects AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object
    FROM unsynced_messages),
offsets AS (
    SELECT object ->> 'monitor_id' AS monitor_id,
           epoch_us(sent_at) - epoch_us(min(received_at)) AS ahead
    FROM objects
    WHERE sent_at IS NOT NULL AND (object ->> 'monitor_id') != ''
      AND regexp_full_match(object ->> 'speed', ' *[+-]?[0-9]+ *')
      AND try_cast(trim(object ->> 'speed') AS INT) >= 0
    GROUP BY object, sent_at),
medians AS (
    SELECT monitor_id, list(ahead ORDER BY ahead)[count(*) // 2 + 1] AS skew
    FROM offsets GROUP BY monitor_id)
SELECT monitor_id, count(*) AS n_messages, skew / 1e6 AS skew_seconds,
       count(*) FILTER (abs(ahead) > 30e6) AS n_off_before,
       count(*) FILTER (abs(ahead - skew) > 30e6) AS n_off_after,
       count(*) FILTER (abs(ahead) > 30e6 AND abs(ahead - skew) <= 30e6) AS n_recovered
FROM offsets JOIN medians USING (monitor_id)
GROUP BY monitor_id, skew
