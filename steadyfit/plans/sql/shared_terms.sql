-- Terms that the other queries share. DuckDB evaluates only those that a query uses.
WITH RECURSIVE
point_rows AS (
    SELECT *, coalesce(isfinite(x) AND isfinite(y), false) AS is_usable FROM sample_points
),
points AS (SELECT DISTINCT ON (point_id) * FROM point_rows),
lines_in_use AS (
    SELECT set_id, a, b, coalesce(nullif(lower(trim(rig, ' ')), ''), 'unknown') AS rig
    FROM point_sets
    WHERE isfinite(a) AND isfinite(b)
),
row_residuals AS (
    SELECT *, y - (a * x + b) AS r FROM point_rows JOIN lines_in_use USING (set_id) WHERE is_usable
),
point_residuals AS (SELECT DISTINCT ON (point_id) * FROM row_residuals),
candidates AS (SELECT * FROM candidate_lines WHERE isfinite(a) AND isfinite(b)),
candidate_totals AS (
    SELECT set_id, model_id, a, b,
        count(point_id) AS n_rows,
        count(*) FILTER (is_usable AND abs(y - (a * x + b)) < 20) AS n_inliers,
        round(fsum(if(point_id IS NULL, 0, least(abs(y - (a * x + b)), 20))), 6) AS total_score
    FROM candidates LEFT JOIN point_rows USING (set_id)
    GROUP BY set_id, model_id, a, b
),
logged_lines AS (
    SELECT *, if(x1 - x2 = 0, 1e-4, x1 - x2) AS dx, (y1 - y2) / dx + 0 AS a, y1 - x1 * a + 0 AS b
    FROM logged_pairs
    WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
),
logged_totals AS (
    SELECT set_id, slot, a, b, bool_or(x1 = x2) AS same_x,
        count(point_id) AS n_rows,
        fsum(if(point_id IS NULL, 0, least(abs(y - (a * x + b)), 20))) AS exact_score,
        round(exact_score, 6) AS total_score
    FROM logged_lines LEFT JOIN point_rows USING (set_id)
    GROUP BY set_id, slot, a, b
),
deciding_fixes AS (
    SELECT *, lower(trim(fix_kind, ' ')) AS kind
    FROM point_fixes
    WHERE kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY fixed_at DESC, fix_id DESC) = 1
),
fixed_points AS (
    SELECT point_id, set_id, x, y, 'original' AS origin
    FROM points ANTI JOIN deciding_fixes USING (point_id)
    UNION ALL
    SELECT point_id, set_id, x, y,
        if(point_id IN (SELECT point_id FROM points), 'updated', 'inserted')
    FROM deciding_fixes
    WHERE kind = 'put'
),
-- Every second piece between quotes is quoted text, whose commas are masked before the split.
csv_fields AS (
    SELECT *,
        row_number() OVER (PARTITION BY csv_path, file_no ORDER BY line_no) AS position,
        array_to_string(
            [if(i % 2 = 0, replace(piece, ',', ';'), piece) FOR piece, i IN split(line_text, '"')],
            '"'
        ) AS masked,
        [
            regexp_replace(regexp_replace(field, '^\s*"(.*)"\s*$', '\1'), '^\s+|\s+$', '', 'g')
            FOR field IN split(lower(masked), ',')
        ] AS fields
    FROM csv_lines
    WHERE regexp_matches(line_text, '\S')
),
csv_values AS (
    SELECT *,
        [
            if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
               AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
            FOR f IN fields
        ] AS numbers
    FROM csv_fields
    WHERE position > 1
),
csv_rows AS (
    SELECT csv_path, file_no,
        if(header.fields[1] = '' AND regexp_full_match(body.fields[1], '[+-]?\d+'),
           try_cast(body.fields[1] AS BIGINT), NULL) AS row_index,
        numbers[list_position(header.fields, 'x')] AS x,
        numbers[list_position(header.fields, 'y')] AS y,
        list_has_all(header.fields, ['x', 'y']) AS has_columns,
        body.line_text
    FROM csv_values AS body JOIN csv_fields AS header USING (csv_path, file_no)
    WHERE header.position = 1
)
