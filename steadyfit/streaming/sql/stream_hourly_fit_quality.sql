SELECT set_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS n_points,
    count(*) FILTER (is_usable AND abs(y - (a * x + b)) < 20) AS n_inliers,
    avg(least(abs(y - (a * x + b)), 20)) AS mean_loss,
    n_points >= 10 AND n_inliers < n_points / 2 AS needs_refit
FROM points JOIN lines_in_use USING (set_id)
WHERE received_at <= observed_at + INTERVAL 1 HOUR
GROUP BY set_id, hour_start
