WITH days AS (
    SELECT cell_date, monitor_id, count(*) FILTER (jammed) AS jammed_minutes, count(*) AS n_cells
    FROM cells GROUP BY ALL)
SELECT cell_date,
       (row_number() OVER (PARTITION BY cell_date ORDER BY jammed_minutes DESC, monitor_id))::INT
           AS rank_no,
       monitor_id, jammed_minutes, n_cells, jammed_minutes / n_cells AS jammed_share
FROM days
WHERE jammed_minutes > 0
QUALIFY rank_no <= 10
