SELECT
    sheet_id, plate_col, value_col, manufacture_year_col, model_year_col,
    CASE
        WHEN unreadable THEN 'unreadable'
        WHEN plate_col IS NULL THEN 'no_plate'
        WHEN value_col IS NULL AND manufacture_year_col IS NULL AND model_year_col IS NULL THEN 'no_measure'
        ELSE 'usable'
    END AS status
FROM sheet_layouts
