WITH counts AS (
    SELECT label, prediction, count(target_id) AS n_cells
    FROM (SELECT (i // 11)::INT AS label, (i % 11)::INT AS prediction FROM range(121) pair(i))
    LEFT JOIN current_predictions USING (label, prediction)
    GROUP BY ALL)
SELECT *, n_cells / nullif(sum(n_cells) OVER (PARTITION BY label), 0) AS share_of_label FROM counts
