SELECT set_id, cutoff, model_id,
    round(fsum(least(abs(y - (a * x + b)), cutoff)), 6) AS total_score,
    count(*) FILTER (is_usable AND abs(y - (a * x + b)) < cutoff) AS n_inliers
FROM (SELECT *, unnest([5, 10, 20, 40, 80]) AS cutoff FROM candidates) JOIN point_rows USING (set_id)
GROUP BY set_id, cutoff, model_id
QUALIFY row_number() OVER (PARTITION BY set_id, cutoff ORDER BY total_score, model_id) = 1
