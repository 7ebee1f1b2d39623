SELECT set_id, min(x) AS x_min, a * x_min + b AS y_at_min, max(x) AS x_max, a * x_max + b AS y_at_max
FROM sample_points LEFT JOIN lines_in_use USING (set_id)
WHERE isfinite(x)
GROUP BY set_id, a, b
