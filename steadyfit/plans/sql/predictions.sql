SELECT point_id, set_id, a * x + b AS pred_y FROM row_residuals
