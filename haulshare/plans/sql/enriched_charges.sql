-- Every charge with its blanks filled. Money is still decimal.
SELECT
    c.* EXCLUDE (highest) REPLACE (
        CASE
            WHEN c.equipment_value > 0 THEN c.equipment_value
            WHEN highest > 0 THEN highest
            ELSE coalesce(m.equipment_value, c.equipment_value)
        END AS equipment_value,
        if(c.manufacture_year > 0, c.manufacture_year, coalesce(m.manufacture_year, c.manufacture_year))
            AS manufacture_year,
        if(c.model_year > 0, c.model_year, coalesce(m.model_year, c.model_year)) AS model_year
    ),
    CASE
        WHEN c.equipment_value > 0 THEN 'own'
        WHEN highest > 0 THEN 'ledger'
        WHEN m.equipment_value IS NOT NULL THEN 'registry'
        ELSE 'none'
    END AS value_source
FROM (SELECT *, max(equipment_value) OVER (PARTITION BY license_plate) AS highest FROM cleaned_charges) c
LEFT JOIN registry_master m ON m.license_plate = c.license_plate
