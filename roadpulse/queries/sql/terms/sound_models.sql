-- The saved models that can be used.
SELECT *
FROM saved_models
WHERE len(input_ids) >= 1 AND len(weights) = 11
  AND len([w FOR w IN weights IF len(w) = 3 * len(input_ids)]) = 11
  AND len([x FOR x IN flatten(weights) IF isfinite(x)]) = 33 * len(input_ids)
  AND (intercepts IS NULL
       OR len(intercepts) = 11 AND len([x FOR x IN intercepts IF isfinite(x)]) = 11)
