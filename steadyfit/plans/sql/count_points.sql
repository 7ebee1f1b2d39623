SELECT set_id, count(*) AS n_points FROM sample_points GROUP BY set_id
