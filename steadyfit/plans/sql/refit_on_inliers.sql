WITH best AS (
    FROM candidate_totals
    WHERE n_rows > 0
    QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY total_score, model_id) = 1
),
refits AS (
    SELECT best.set_id, model_id, count(x) AS n_inliers,
        if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
        avg(y) - slope * avg(x) AS intercept,
        if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS fit
    FROM best LEFT JOIN point_rows AS p ON p.set_id = best.set_id AND abs(y - (a * x + b)) < 20
    GROUP BY best.set_id, model_id
)
SELECT set_id, model_id, n_inliers,
    if(abs(slope) < 1e-9, 0, slope) AS refit_a,
    if(abs(intercept) < 1e-9, 0, intercept) AS refit_b,
    if(abs(fit) < 1e-9, 0, fit) AS r_squared
FROM refits
