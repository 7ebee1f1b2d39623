WITH levelled AS (
    SELECT set_id, sensor_id, if(abs(r) < 20, r, NULL) AS inlier_r,
        inlier_r - avg(inlier_r) OVER (PARTITION BY set_id) AS excess
    FROM point_residuals
)
SELECT sensor_id, count(*) AS n_points, count(DISTINCT set_id) AS n_sets,
    avg((inlier_r IS NULL)::INT) AS outlier_share,
    if(abs(avg(excess)) < 1e-9, 0, avg(excess)) AS bias
FROM levelled
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
