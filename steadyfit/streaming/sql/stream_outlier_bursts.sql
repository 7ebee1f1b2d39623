WITH outliers AS (
    SELECT set_id, observed_at, abs(r) AS residual,
        lag(observed_at) OVER (PARTITION BY set_id ORDER BY observed_at) AS previous_at
    FROM point_residuals
    WHERE abs(r) >= 20 AND received_at <= observed_at + INTERVAL 1 HOUR
),
numbered AS (
    SELECT *,
        count(*) FILTER (observed_at > previous_at + INTERVAL 10 MINUTE)
            OVER (PARTITION BY set_id ORDER BY observed_at) AS burst_no
    FROM outliers
)
SELECT set_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(*) AS n_outliers, max(residual) AS max_residual
FROM numbered
GROUP BY set_id, burst_no
HAVING count(*) >= 3
