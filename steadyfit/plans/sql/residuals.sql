SELECT point_id, set_id, abs(r) AS residual FROM row_residuals
