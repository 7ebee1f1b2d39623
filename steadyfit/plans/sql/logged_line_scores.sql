SELECT set_id, min(slot) AS first_slot, a, b, min(total_score) AS total_score
FROM logged_totals
GROUP BY set_id, a, b
