WITH centred AS (SELECT set_id, r, median(r) OVER (PARTITION BY set_id) AS centre FROM row_residuals),
scales AS (
    SELECT set_id, count(*) AS n_usable, centre, 1.4826 * median(abs(r - centre)) AS scale
    FROM centred
    GROUP BY set_id, centre
)
SELECT set_id, n_usable,
    if(abs(centre) < 1e-9, 0, centre) AS median_residual,
    if(abs(scale) < 1e-9, 0, scale) AS noise_scale,
    if(abs(2 * scale) < 1e-9, 0, 2 * scale) AS suggested_cutoff
FROM scales
