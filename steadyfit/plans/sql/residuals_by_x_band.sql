WITH banded AS (
    SELECT set_id, x, r, greatest(-20, least(r, 20)) AS limited,
        10 * (row_number() OVER (PARTITION BY set_id ORDER BY x, point_id) - 1)
            // count(*) OVER (PARTITION BY set_id) AS band
    FROM point_residuals
)
SELECT set_id, band::INT AS band, count(*) AS n_points, min(x) AS x_from, max(x) AS x_to,
    if(abs(avg(limited)) < 1e-9, 0, avg(limited)) AS mean_residual,
    count(*) FILTER (r >= 20) AS n_above,
    count(*) FILTER (r <= -20) AS n_below
FROM banded
GROUP BY set_id, band
