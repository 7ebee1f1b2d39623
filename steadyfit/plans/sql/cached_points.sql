SELECT set_id, x, y, point_id FROM sample_points
