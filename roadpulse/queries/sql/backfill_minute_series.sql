SELECT *, (minute_ts AT TIME ZONE 'UTC')::DATE AS cell_date FROM reading_snapshots
