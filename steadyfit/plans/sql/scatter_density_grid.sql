WITH framed AS (
    SELECT set_id, x, y, abs(y - (a * x + b)) < 20 AS is_inlier,
        min(x) OVER whole AS x_lo, max(x) OVER whole AS x_hi,
        min(y) OVER whole AS y_lo, max(y) OVER whole AS y_hi
    FROM point_rows LEFT JOIN lines_in_use USING (set_id)
    WHERE is_usable
    WINDOW whole AS (PARTITION BY set_id)
)
SELECT set_id,
    if(x_lo = x_hi, 0, least(floor((x - x_lo) / (x_hi - x_lo) * 32), 31))::INT AS x_cell,
    if(y_lo = y_hi, 0, least(floor((y - y_lo) / (y_hi - y_lo) * 32), 31))::INT AS y_cell,
    count(*) AS n_points,
    sum(is_inlier::INT)::BIGINT AS n_inliers
FROM framed
GROUP BY set_id, x_cell, y_cell
