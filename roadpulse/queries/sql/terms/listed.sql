-- Every position in the list of a usable target.
SELECT target_id, len(related_ids) AS width, unnest(related_ids) AS monitor_id,
       (generate_subscripts(related_ids, 1) - 1)::INT AS pos
FROM usable_targets
