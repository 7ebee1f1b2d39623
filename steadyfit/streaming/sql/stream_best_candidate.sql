SELECT set_id, count(*) AS n_points, model_id,
    round(fsum(least(abs(y - (a * x + b)), 20)), 6) AS total_score
FROM candidates JOIN points USING (set_id)
GROUP BY set_id, model_id
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY total_score, model_id) = 1
