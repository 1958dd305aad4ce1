SELECT
    age_bucket,
    (row_number() OVER (ORDER BY min(fleet_age) NULLS LAST))::INT AS bucket_position,
    count(*) AS plates,
    (SELECT avg(fleet_age) FROM asset_profiles) AS mean_age,
    (SELECT count(fleet_age) FROM asset_profiles) AS aged_plates,
    (SELECT count(DISTINCT license_plate) FROM rolled_up_months WHERE fleet_age IS NOT NULL) AS base_aged_plates
FROM asset_profiles
WHERE (SELECT count(fleet_age) FROM asset_profiles) > 0
GROUP BY age_bucket
