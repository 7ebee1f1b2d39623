WITH decided AS (
    SELECT point_id, is_outlier
    FROM point_reviews
    WHERE is_outlier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
trials AS (
    SELECT rig, r, is_outlier, unnest(range(1, 101))::INT AS cutoff
    FROM point_residuals JOIN decided USING (point_id)
)
SELECT rig, count(*) AS n_labelled, cutoff AS best_cutoff,
    count(*) FILTER ((abs(r) >= cutoff) <> is_outlier) AS n_mistakes,
    max(if(cutoff = 20, n_mistakes, NULL)) OVER (PARTITION BY rig) AS n_mistakes_default
FROM trials
GROUP BY rig, cutoff
QUALIFY row_number() OVER (PARTITION BY rig ORDER BY n_mistakes, cutoff) = 1
