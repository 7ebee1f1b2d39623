SELECT set_id, count(point_id) AS n_rows,
    if(a IS NULL, NULL, count(*) FILTER (is_usable AND abs(y - (a * x + b)) < 20)) AS n_inliers,
    if(a IS NULL, NULL, fsum(if(point_id IS NULL, 0, least(abs(y - (a * x + b)), 20)))) AS total_score,
    total_score / nullif(n_rows, 0) AS mean_loss
FROM (SELECT set_id FROM point_sets)
LEFT JOIN lines_in_use USING (set_id)
LEFT JOIN point_rows USING (set_id)
GROUP BY set_id, a, b
