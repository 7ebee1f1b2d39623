SELECT point_id, p.set_id, count(c.model_id) AS n_near,
    first(c.model_id ORDER BY abs(y - (a * x + b)), c.model_id) AS model_id,
    min(abs(y - (a * x + b))) AS residual
FROM points AS p
LEFT JOIN candidates AS c ON c.set_id = p.set_id AND abs(y - (a * x + b)) < 20
GROUP BY point_id, p.set_id
