-- Every slot in the frame of a sound model.
SELECT *, unnest([3, 2, 1]) AS minutes_back
FROM (
    SELECT model_path, unnest(input_ids) AS input_id, generate_subscripts(input_ids, 1) AS pos
    FROM sound_models)
