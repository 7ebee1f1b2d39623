SELECT set_id, count(*) AS n_comparisons
FROM sample_points JOIN candidates USING (set_id)
GROUP BY set_id
