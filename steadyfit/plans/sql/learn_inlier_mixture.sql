WITH RECURSIVE history AS (
    SELECT set_id, 0 AS step, count(*) AS n_usable, greatest(max(r) - min(r), 40) AS width,
        95e-2 AS s, 1e1 AS sigma
    FROM row_residuals
    GROUP BY set_id
    UNION ALL
    SELECT set_id, step + 1, n_usable, width, greatest(0.01, least(avg(p), 0.99)),
        if(sum(p) < 1e-9, sigma, greatest(sqrt(sum(p * r * r) / sum(p)), 0.1))
    FROM (
        SELECT history.*, r, exp(-((r / sigma) ** 2) / 2) / sigma / sqrt(2 * pi()) AS g,
            s * g / (s * g + (1 - s) / width) AS p
        FROM history JOIN row_residuals USING (set_id)
        WHERE step < 10
    )
    GROUP BY set_id, step, n_usable, width, sigma
)
SELECT set_id, n_usable, s AS inlier_share, sigma FROM history WHERE step = 10
