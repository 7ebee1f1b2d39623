SELECT set_id,
    (row_number() OVER (PARTITION BY set_id ORDER BY abs(r) DESC, point_id))::INT AS outlier_rank,
    point_id, x, y, abs(r) AS residual
FROM point_residuals
WHERE abs(r) >= 20
QUALIFY outlier_rank <= 10
