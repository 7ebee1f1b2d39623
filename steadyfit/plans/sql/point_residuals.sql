SELECT point_id, set_id,
    if(isfinite(x), a * x + b, NULL) AS pred_y,
    if(is_usable, abs(y - pred_y), NULL) AS residual,
    if(a IS NULL, NULL, if(residual < 20, residual, 20)) AS loss,
    if(a IS NULL, NULL, coalesce(residual < 20, false)) AS is_inlier
FROM points LEFT JOIN lines_in_use USING (set_id)
