SELECT set_id, count(*) AS n_drawn, count(DISTINCT (a, b)) AS n_distinct
FROM logged_lines
GROUP BY set_id
