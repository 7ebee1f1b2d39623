SELECT set_id, slot AS first_slot, a, b, total_score
FROM logged_totals
WHERE n_rows > 0
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY total_score, a, b, slot) = 1
