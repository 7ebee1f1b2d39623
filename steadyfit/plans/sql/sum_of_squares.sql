SELECT count(*) AS n_values, coalesce(fsum(y * y), 0) AS sum_of_squares
FROM sample_points
WHERE isfinite(y)
