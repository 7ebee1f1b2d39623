SELECT set_id, point_id, row_number() OVER (PARTITION BY set_id ORDER BY point_id) - 1 AS row_index
FROM points
