SELECT hash_key, hash_field, hash_value, reason, n_copies
FROM inspected_cells
WHERE reason IS NOT NULL
