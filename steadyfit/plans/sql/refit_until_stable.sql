WITH RECURSIVE history AS (
    SELECT set_id, 0 AS n_refits, a, b FROM lines_in_use
    UNION ALL
    SELECT set_id, n_refits + 1, regr_slope(y, x), avg(y) - regr_slope(y, x) * avg(x)
    FROM history JOIN point_rows USING (set_id)
    WHERE n_refits < 10 AND is_usable AND round(abs(y - (a * x + b)), 6) < 20
    GROUP BY set_id, n_refits
    HAVING min(x) < max(x)
),
inliers AS (
    SELECT set_id, n_refits, a, b,
        coalesce(list_sort(list(point_id) FILTER (round(abs(y - (a * x + b)), 6) < 20)), []) AS ids
    FROM history JOIN point_rows USING (set_id)
    WHERE is_usable
    GROUP BY set_id, n_refits, a, b
),
verdicts AS (
    SELECT *,
        CASE
            WHEN ids = lag(ids) OVER in_turn THEN 'stable'
            WHEN n_refits = 10 THEN 'limit'
            WHEN lead(n_refits) OVER in_turn IS NULL THEN 'stuck'
        END AS status
    FROM inliers
    WINDOW in_turn AS (PARTITION BY set_id ORDER BY n_refits)
)
SELECT set_id, status, n_refits, if(abs(a) < 1e-9, 0, a) AS a, if(abs(b) < 1e-9, 0, b) AS b,
    len(ids) AS n_inliers
FROM verdicts
WHERE status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY n_refits) = 1
