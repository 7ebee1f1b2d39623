WITH tied AS (
    FROM candidate_totals
    WHERE n_rows > 0
    QUALIFY total_score = min(total_score) OVER (PARTITION BY set_id)
)
SELECT set_id, total_score, count(*) AS n_tied,
    first(tied.model_id ORDER BY tied.a, tied.b, tied.model_id) AS model_id,
    first(tied.a ORDER BY tied.a, tied.b) AS a,
    first(tied.b ORDER BY tied.a, tied.b) AS b,
    min(tied.model_id) AS first_model_id,
    arg_min(tied.a, tied.model_id) AS first_a,
    arg_min(tied.b, tied.model_id) AS first_b
FROM tied
GROUP BY set_id, total_score
