SELECT point_id, set_id, if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y, origin
FROM fixed_points
