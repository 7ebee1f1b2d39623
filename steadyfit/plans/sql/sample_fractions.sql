SELECT set_id, count(*) AS n_points, least(round_even(5e5 / n_points, 0) / 100 + 0.05, 1) AS fraction
FROM sample_points
GROUP BY set_id
