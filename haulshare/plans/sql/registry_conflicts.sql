SELECT
    license_plate,
    count(DISTINCT sheet_id) AS sheets,
    count(DISTINCT equipment_value) AS distinct_values,
    count(DISTINCT manufacture_year) AS distinct_manufacture_years,
    count(DISTINCT model_year) AS distinct_model_years,
    min(equipment_value)::DOUBLE AS lowest_value,
    max(equipment_value)::DOUBLE AS highest_value,
    first(equipment_value::DOUBLE ORDER BY modified_at DESC, equipment_value DESC)
        FILTER (equipment_value IS NOT NULL) AS newest_value
FROM registry_vehicles
WHERE has_measure
GROUP BY license_plate
HAVING greatest(distinct_values, distinct_manufacture_years, distinct_model_years) > 1
