WITH earlier AS (
    SELECT license_plate, max(equipment_value) AS worth, max(manufacture_year) AS made, max(model_year) AS model
    FROM registry_vehicles
    WHERE has_measure AND modified_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY license_plate
)
SELECT
    m.* REPLACE (m.equipment_value::DOUBLE AS equipment_value),
    CASE
        WHEN e.license_plate IS NULL THEN 'inserted'
        WHEN m.equipment_value IS DISTINCT FROM e.worth
            OR m.manufacture_year IS DISTINCT FROM e.made
            OR m.model_year IS DISTINCT FROM e.model THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM registry_master m LEFT JOIN earlier e ON m.license_plate = e.license_plate
