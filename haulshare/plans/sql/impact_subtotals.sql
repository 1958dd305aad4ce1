SELECT
    grouping(label_year, fund, equipment_type, tier)::INT AS total_mask,
    label_year, fund, equipment_type, tier,
    count(*) AS asset_months,
    count(DISTINCT license_plate) AS plates,
    sum(current_payment)::DOUBLE AS current_total,
    sum(simulated_payment)::DOUBLE AS simulated_total,
    count(*) FILTER (difference < 0) AS cheaper,
    count(*) FILTER (difference > 0) AS dearer
FROM reported_months
GROUP BY CUBE (label_year, fund, equipment_type, tier)
HAVING count(*) > 0
