SELECT set_id, slot, line.x1 = line.x2 AS same_x, dx, a, b
FROM logged_pairs LEFT JOIN logged_lines AS line USING (set_id, slot)
