WITH scored AS (FROM logged_totals WHERE n_rows > 0),
entries AS (
    SELECT set_id, 'distinct' AS variant, a, b, total_score, 0 AS slot FROM scored
    UNION ALL
    SELECT set_id, 'accumulate', a, b, round(count(*) * min(exact_score), 6), 0
    FROM scored
    GROUP BY set_id, a, b
    UNION ALL
    SELECT set_id, 'first_drawn', a, b, total_score, slot FROM scored WHERE NOT same_x
)
SELECT set_id, variant, a, b, total_score
FROM entries
QUALIFY row_number() OVER (PARTITION BY set_id, variant ORDER BY total_score, slot, a, b) = 1
