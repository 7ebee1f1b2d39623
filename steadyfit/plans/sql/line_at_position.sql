SELECT set_id, model_id, a, b
FROM candidates
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY model_id) - 1 = 5
