SELECT monitor_id, date_trunc(grain, minute_ts) AS period_start, grain,
       sum(speed_sum)::BIGINT AS speed_sum, sum(vehicle_count)::BIGINT AS vehicle_count,
       count(*) AS n_cells, count(*) FILTER (jammed) AS n_jammed
FROM (SELECT *, if(cell_date >= max(cell_date) OVER () - 1, 'minute', 'hour') AS grain FROM cells)
GROUP BY ALL
