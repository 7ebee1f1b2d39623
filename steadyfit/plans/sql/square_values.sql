SELECT point_id, y, y * y AS square FROM sample_points WHERE isfinite(y)
