SELECT set_id, slot, total_score,
    (min({score: total_score, slot: slot}) OVER so_far).slot AS best_slot,
    min(total_score) OVER so_far AS best_score,
    best_slot = slot AS improved
FROM logged_totals
WINDOW so_far AS (PARTITION BY set_id ORDER BY slot)
