WITH names AS (
    SELECT DISTINCT csv_path,
        regexp_extract(
            split_part(csv_path, '/', -1),
            replace('^samples_for_line_a_#_b_#\.csv$', '#', '([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)'),
            ['a', 'b']
        ) AS claim
    FROM csv_lines
),
claims AS (
    SELECT csv_path, try_cast(claim.a AS DOUBLE) AS a, try_cast(claim.b AS DOUBLE) AS b
    FROM names
    WHERE isfinite(a) AND isfinite(b)
)
SELECT csv_path, count(file_no) AS n_rows, a, b,
    if(a IS NULL, NULL, fsum(if(file_no IS NULL, 0, least(abs(y - (a * x + b)), 20)))) AS total_score,
    if(a IS NULL, NULL, count(*) FILTER (abs(y - (a * x + b)) < 20)) AS n_inliers
FROM names LEFT JOIN claims USING (csv_path) LEFT JOIN csv_rows USING (csv_path)
GROUP BY csv_path, a, b
