SELECT target_id, model_path,
       list_sort([id FOR id IN list_distinct(related_ids) IF NOT list_contains(input_ids, id)])
           AS added_ids,
       list_sort([id FOR id IN list_distinct(input_ids) IF NOT list_contains(related_ids, id)])
           AS dropped_ids
FROM current_models JOIN usable_targets USING (target_id)
WHERE input_ids IS DISTINCT FROM related_ids
