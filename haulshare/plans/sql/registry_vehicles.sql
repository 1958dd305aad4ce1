-- Every distinct registry row that names a vehicle, typed.
WITH picked AS (
    SELECT DISTINCT
        sheet_id, row_no, modified_at,
        cells[plate_col] AS plate_cell, cells[value_col] AS value_cell, cells[chassis_col] AS chassis_cell,
        cells[manufacture_year_col] AS made_cell, cells[model_year_col] AS model_cell
    FROM registry_rows JOIN sheet_layouts USING (sheet_id)
)
SELECT
    sheet_id, row_no, modified_at,
    as_code(plate_cell) AS license_plate,
    CASE WHEN as_money(value_cell) > 0 THEN as_money(value_cell) END AS equipment_value,
    as_number(made_cell) AS manufacture_year,
    as_number(model_cell) AS model_year,
    nullif(as_code(chassis_cell), '') AS chassis,
    coalesce(equipment_value, manufacture_year, model_year) IS NOT NULL AS has_measure
FROM picked
WHERE license_plate NOT IN ('', 'NAN', 'NONE', 'TOTAL', 'PLACA')
