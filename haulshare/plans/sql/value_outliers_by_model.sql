WITH valued AS (
    SELECT
        row_seq,
        license_plate,
        trimmed(equipment_brand) || ' — ' || trimmed(equipment_model) AS brand_model,
        model_year,
        equipment_value,
        equipment_value = max(equipment_value) OVER (PARTITION BY license_plate) AS is_plate_maximum
    FROM ledger_clean
    WHERE equipment_value > 0
), limits AS (
    SELECT
        brand_model,
        model_year,
        lower_fence_of(equipment_value) AS lower_fence,
        upper_fence_of(equipment_value) AS upper_fence
    FROM valued
    GROUP BY brand_model, model_year
    HAVING count(*) >= 4
)
SELECT v.* EXCLUDE (is_plate_maximum), lower_fence, upper_fence, is_plate_maximum
FROM valued v JOIN limits l ON l.brand_model = v.brand_model AND l.model_year IS NOT DISTINCT FROM v.model_year
WHERE equipment_value NOT BETWEEN lower_fence AND upper_fence
