SELECT set_id, a, b, min(slot) AS first_slot, count(*) AS n_draws
FROM logged_lines
GROUP BY set_id, a, b
