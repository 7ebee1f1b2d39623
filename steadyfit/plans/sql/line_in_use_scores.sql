SELECT set_id, a, b, fsum(if(point_id IS NULL, 0, least(abs(y - (a * x + b)), 20))) AS total_score
FROM lines_in_use LEFT JOIN point_rows USING (set_id)
GROUP BY set_id, a, b
