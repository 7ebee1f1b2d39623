SELECT set_id, slot, x1, y1, x2, y2, a, b FROM logged_lines
