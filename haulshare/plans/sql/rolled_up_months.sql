-- One row per month and plate. Money is still decimal.
WITH months AS (
    SELECT
        month_label,
        license_plate,
        sum(transaction_amount) AS current_payment,
        max(equipment_value) AS equipment_value,
        any_value(equipment_type ORDER BY row_seq) AS equipment_type,
        any_value(equipment_brand ORDER BY row_seq) AS equipment_brand,
        any_value(equipment_model ORDER BY row_seq) AS equipment_model,
        any_value(manufacture_year ORDER BY row_seq) AS manufacture_year,
        any_value(model_year ORDER BY row_seq) AS model_year,
        any_value(entry_type ORDER BY row_seq) AS entry_type,
        any_value(fund ORDER BY row_seq) AS fund
    FROM enriched_charges
    WHERE month_label IS NOT NULL
    GROUP BY month_label, license_plate
)
SELECT
    *,
    if(model_year > 0, model_year, manufacture_year) AS fleet_year_base,
    CASE WHEN 2025 - fleet_year_base BETWEEN 0 AND 80 THEN 2025 - fleet_year_base END AS fleet_age,
    bucket_of(fleet_age) AS age_bucket
FROM months
