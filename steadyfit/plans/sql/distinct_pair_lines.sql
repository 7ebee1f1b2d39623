SELECT set_id, min(slot) AS first_slot, a, b, count(*) AS n_draws,
    (sum(count(*)) OVER (PARTITION BY set_id))::BIGINT AS n_drawn,
    count(*) OVER (PARTITION BY set_id) AS n_distinct
FROM logged_lines
GROUP BY set_id, a, b
