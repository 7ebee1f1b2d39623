SELECT model_id, set_id, total_score, n_inliers,
    rank() OVER (PARTITION BY set_id ORDER BY total_score) AS score_rank
FROM candidate_totals
