SELECT point_id, set_id,
    row_number() OVER (PARTITION BY set_id ORDER BY received_at, point_id) - 1 AS set_index,
    row_number() OVER (ORDER BY received_at, point_id) - 1 AS table_index
FROM points
WHERE is_usable
