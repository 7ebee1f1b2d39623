SELECT csv_path, file_no, row_index, x, y,
    CASE
        WHEN NOT has_columns THEN 'no_columns'
        WHEN x IS NULL OR y IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status
FROM csv_rows
