SELECT set_id, count(*) AS n_drawn, count(DISTINCT (t.a, t.b)) AS n_distinct,
    first(t.a ORDER BY t.total_score, t.a, t.b) AS a,
    first(t.b ORDER BY t.total_score, t.a, t.b) AS b,
    min(t.total_score) AS total_score
FROM logged_totals AS t
WHERE n_rows > 0
GROUP BY set_id
