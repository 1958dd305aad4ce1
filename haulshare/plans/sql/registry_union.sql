SELECT sheet_id, row_no, license_plate, equipment_value::DOUBLE AS equipment_value, manufacture_year, model_year
FROM registry_vehicles
WHERE has_measure
