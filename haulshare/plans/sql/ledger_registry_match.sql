WITH charged AS (
    SELECT
        license_plate,
        count(*) AS n,
        sum(transaction_amount) AS paid,
        max(equipment_value) FILTER (equipment_value > 0) AS worth
    FROM cleaned_charges
    GROUP BY license_plate
)
SELECT
    coalesce(c.license_plate, m.license_plate) AS license_plate,
    CASE WHEN m.license_plate IS NULL THEN 'ledger_only' WHEN n IS NULL THEN 'registry_only' ELSE 'both' END
        AS presence,
    coalesce(n, 0) AS charges,
    coalesce(paid, 0)::DOUBLE AS amount,
    worth::DOUBLE AS ledger_value,
    equipment_value::DOUBLE AS registry_value,
    (equipment_value - worth)::DOUBLE AS value_gap,
    (worth > 300000) <> (equipment_value > 300000) AS tier_differs
FROM charged c FULL JOIN registry_master m ON m.license_plate = c.license_plate
