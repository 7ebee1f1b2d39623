SELECT set_id, count(opened_at) > 0 AS is_registered,
    count(point_id) AS n_rows,
    n_rows - count(DISTINCT point_id) AS n_repeats,
    count(*) FILTER (is_usable) AS n_usable,
    count(DISTINCT x + 0) FILTER (is_usable) AS n_distinct_x,
    CASE
        WHEN n_rows = 0 THEN 'empty'
        WHEN n_usable = 0 THEN 'unusable'
        WHEN n_distinct_x = 1 THEN 'single_x'
        ELSE 'ready'
    END AS status
FROM point_sets FULL JOIN point_rows USING (set_id)
GROUP BY set_id
