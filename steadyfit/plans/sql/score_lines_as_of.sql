SELECT point_id, p.set_id, model_id,
    if(model_id IS NULL, NULL, least(abs(y - (a * x + b)), 20)) AS loss
FROM points AS p LEFT JOIN candidates AS c ON c.set_id = p.set_id AND proposed_at <= observed_at
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY proposed_at DESC, model_id DESC) = 1
