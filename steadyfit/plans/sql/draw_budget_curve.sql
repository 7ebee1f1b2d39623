WITH gaps AS (
    SELECT row_number() OVER so_far AS budget, n_rows,
        min(total_score) OVER so_far - min(total_score) OVER (PARTITION BY set_id) AS gap
    FROM logged_totals
    WHERE n_rows > 0
    WINDOW so_far AS (PARTITION BY set_id ORDER BY slot)
)
SELECT budget, count(gap) AS n_sets, count(*) FILTER (gap = 0) AS n_settled,
    avg(gap / n_rows) AS mean_gap
FROM (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS budget) LEFT JOIN gaps USING (budget)
GROUP BY budget
