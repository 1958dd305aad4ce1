SELECT license_plate, oldest AS fleet_age, bucket_of(oldest) AS age_bucket, * EXCLUDE (license_plate, oldest)
FROM (
    SELECT
        license_plate,
        max(fleet_age) AS oldest,
        sum(current_payment)::DOUBLE AS total_paid,
        first(entry_type ORDER BY month_label) AS entry_type,
        first(equipment_brand ORDER BY month_label) AS equipment_brand,
        first(equipment_model ORDER BY month_label) AS equipment_model
    FROM reported_months
    GROUP BY license_plate
)
