SELECT point_id, set_id, if(is_usable, least(abs(y - (a * x + b)), 20), 20) AS loss
FROM point_rows JOIN lines_in_use USING (set_id)
