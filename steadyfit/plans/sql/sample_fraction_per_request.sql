WITH sized AS (
    SELECT request_id, iterations,
        (SELECT count(*) FROM sample_points AS p WHERE p.set_id = r.set_id) AS n_points
    FROM fit_requests AS r
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY revision DESC) = 1
)
SELECT request_id, n_points,
    CASE WHEN n_points > 0 AND iterations > 0
        THEN least(round_even(1e2 * iterations / n_points, 0) / 100 + 0.05, 1)
    END AS fraction,
    CASE WHEN n_points > 0 AND iterations > 0
        THEN n_points * least(iterations, n_points)
    END AS n_evaluations
FROM sized
