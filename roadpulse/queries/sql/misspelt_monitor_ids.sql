WITH counts AS (
    SELECT monitor_id, count(*) AS n_readings,
           regexp_extract_all(translate(monitor_id, '０１２３４５６７８９', '0123456789'), '[0-9]+')
               AS numbers
    FROM readings
    GROUP BY monitor_id)
SELECT odd.monitor_id, odd.n_readings, likely.monitor_id AS likely_id, likely.n_readings AS n_likely
FROM counts odd
JOIN counts likely ON likely.monitor_id = printf('%04d', try_cast(odd.numbers[1] AS BIGINT))
WHERE len(odd.numbers) = 1 AND odd.monitor_id <> likely.monitor_id
