SELECT point_id, set_id, sensor_id, observed_at, r AS signed_residual
FROM point_residuals
WHERE abs(r) >= 20
