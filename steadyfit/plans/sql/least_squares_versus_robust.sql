WITH plain AS (
    SELECT set_id, regr_slope(y, x) AS a, avg(y) - a * avg(x) AS b
    FROM point_rows
    WHERE is_usable
    GROUP BY set_id
    HAVING min(x) < max(x)
),
robust AS (SELECT set_id, min(total_score) AS robust_score FROM logged_totals GROUP BY set_id)
SELECT set_id, if(abs(a) < 1e-9, 0, a) AS ols_a, if(abs(b) < 1e-9, 0, b) AS ols_b,
    round(fsum(least(abs(y - (a * x + b)), 20)), 6) AS ols_score,
    robust_score,
    CASE sign(robust_score - ols_score)
        WHEN -1 THEN 'robust' WHEN 0 THEN 'tie' WHEN 1 THEN 'least_squares'
    END AS winner
FROM plain JOIN point_rows USING (set_id) LEFT JOIN robust USING (set_id)
GROUP BY set_id, a, b, robust_score
