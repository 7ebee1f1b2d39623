WITH versions AS (
    SELECT 'old' AS version, set_id, model_id, a, b, point_id, x, y
    FROM candidates LEFT JOIN points USING (set_id)
    UNION ALL
    SELECT 'new', set_id, model_id, a, b, point_id, x, y
    FROM candidates LEFT JOIN fixed_points USING (set_id)
),
best AS (
    SELECT version, set_id, model_id,
        round(fsum(if(point_id IS NULL, 0, least(abs(y - (a * x + b)), 20))), 6) AS score
    FROM versions
    GROUP BY version, set_id, model_id
    QUALIFY row_number() OVER (PARTITION BY version, set_id ORDER BY score, model_id) = 1
)
SELECT set_id, earlier.model_id AS old_model_id, earlier.score AS old_score,
    later.model_id AS new_model_id, later.score AS new_score,
    old_model_id <> new_model_id AS changed
FROM best AS earlier JOIN best AS later USING (set_id)
WHERE earlier.version = 'old' AND later.version = 'new'
