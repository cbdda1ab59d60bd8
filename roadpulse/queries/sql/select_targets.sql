SELECT target_id, related_ids AS input_ids FROM usable_targets
