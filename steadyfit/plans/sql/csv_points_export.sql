SELECT row_number() OVER (ORDER BY point_id) - 1 AS row_index,
    if(isfinite(x), x, NULL) AS x,
    if(isfinite(y), y, NULL) AS y
FROM sample_points
