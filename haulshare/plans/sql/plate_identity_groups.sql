WITH RECURSIVE sightings AS (
    SELECT DISTINCT license_plate, chassis FROM registry_vehicles
), reachable (license_plate, other) AS (
    SELECT license_plate, license_plate FROM sightings
    UNION
    SELECT r.license_plate, b.license_plate
    FROM reachable r JOIN sightings a ON a.license_plate = r.other JOIN sightings b ON b.chassis = a.chassis
)
SELECT
    r.license_plate,
    min(r.other) AS group_plate,
    count(*) AS group_size,
    max(m.equipment_value)::DOUBLE AS group_value
FROM reachable r LEFT JOIN registry_master m ON m.license_plate = r.other
GROUP BY r.license_plate
