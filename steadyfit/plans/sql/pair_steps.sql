SELECT set_id, slot, dx FROM logged_lines
