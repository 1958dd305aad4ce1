-- The year from which each row aged before 2026 comes from the first of its charges that had been posted by then.
WITH earlier AS (
    SELECT
        month_label,
        license_plate,
        any_value(model_year ORDER BY row_seq) AS first_model_year,
        2025 - if(first_model_year > 0, first_model_year, any_value(manufacture_year ORDER BY row_seq)) AS years
    FROM enriched_charges
    WHERE posted_at IS NULL OR epoch(posted_at) < epoch(TIMESTAMP '2026-01-01')
    GROUP BY month_label, license_plate
), aged AS (
    SELECT
        b.* EXCLUDE (fleet_age, age_bucket),
        CASE WHEN 2026 - fleet_year_base BETWEEN 0 AND 80 THEN 2026 - fleet_year_base END AS fleet_age,
        CASE WHEN years BETWEEN 0 AND 80 THEN years END AS previous_age,
        e.license_plate IS NOT NULL AS was_stored
    FROM asset_month_build b LEFT JOIN earlier e ON (e.month_label, e.license_plate) = (b.month_label, b.license_plate)
)
SELECT
    * EXCLUDE (previous_age, was_stored),
    bucket_of(fleet_age) AS age_bucket,
    previous_age,
    CASE WHEN was_stored THEN bucket_of(previous_age) END AS previous_bucket
FROM aged
