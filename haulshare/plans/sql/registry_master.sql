-- The highest value and years per plate. Money is still decimal.
SELECT
    license_plate,
    max(equipment_value) AS equipment_value,
    max(manufacture_year) AS manufacture_year,
    max(model_year) AS model_year
FROM registry_vehicles
WHERE has_measure
GROUP BY license_plate
