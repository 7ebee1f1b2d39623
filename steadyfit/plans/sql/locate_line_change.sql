WITH tallies AS (
    SELECT set_id, model_id, observed_at, (abs(y - (a * x + b)) >= 20)::INT AS is_outlier,
        row_number() OVER in_time - 1 AS n_before,
        sum(is_outlier) OVER in_time - is_outlier AS head,
        sum(is_outlier) OVER (PARTITION BY set_id, model_id) AS whole
    FROM points JOIN candidates USING (set_id)
    WHERE is_usable AND observed_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY set_id, model_id ORDER BY observed_at, point_id)
)
SELECT set_id, n_before, observed_at AS changed_at,
    min({n: head, id: model_id}).id AS model_before,
    min({n: whole - head, id: model_id}).id AS model_after,
    (min(head) + min(whole - head))::BIGINT AS n_outliers,
    min(whole)::BIGINT AS n_outliers_unsplit
FROM tallies
WHERE n_before > 0
GROUP BY set_id, n_before, observed_at
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY n_outliers, n_before) = 1
