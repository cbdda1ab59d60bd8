WITH minutes AS (
    SELECT monitor_id, count(*) AS n, count(*) FILTER (speed > 250) AS n_high,
           avg(speed) AS reported, avg(speed) FILTER (speed <= 250) AS plausible
    FROM readings
    GROUP BY monitor_id, date_trunc('minute', ts))
SELECT monitor_id, sum(n)::BIGINT AS n_readings, sum(n_high)::BIGINT AS n_faults,
       count(*) AS n_minutes,
       count(*) FILTER (
           n_high = n OR least(floor(reported / 10), 10) <> least(floor(plausible / 10), 10))
           AS n_misclassed
FROM minutes
GROUP BY monitor_id
HAVING n_faults > 0
