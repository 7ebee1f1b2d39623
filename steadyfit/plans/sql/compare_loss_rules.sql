WITH distances AS (
    SELECT set_id, model_id, abs(y - (a * x + b)) AS r
    FROM candidates JOIN point_rows USING (set_id)
    WHERE is_usable
),
losses AS (
    SELECT set_id, model_id,
        fsum(least(r, 20)) AS capped_absolute,
        fsum(least(r * r, 400)) AS capped_square,
        (count(*) FILTER (r >= 20))::DOUBLE AS outlier_count,
        list_sort(list(r))[(count(*) + 1) // 2] AS median_residual
    FROM distances
    GROUP BY set_id, model_id
)
SELECT set_id, loss_rule, model_id, round(exact_loss, 6) AS loss
FROM losses UNPIVOT (
    exact_loss FOR loss_rule IN (capped_absolute, capped_square, outlier_count, median_residual)
)
QUALIFY row_number() OVER (PARTITION BY set_id, loss_rule ORDER BY loss, model_id) = 1
