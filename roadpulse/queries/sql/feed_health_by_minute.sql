SELECT date_trunc('minute', received_at) AS minute_ts, count(*) AS n_messages,
       count(reason) AS n_invalid,
       count(*) FILTER (reason IS NULL AND sent_at IS NULL) AS n_unstamped,
       count(*) FILTER (reason IS NULL AND received_at > sent_at + INTERVAL 30 SECOND) AS n_late,
       count(DISTINCT monitor_id) FILTER (reason IS NULL) AS n_monitors
FROM inspected_messages
GROUP BY ALL
