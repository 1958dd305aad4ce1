-- Every pair of a distinct equipment value and a valid tier that holds it.
SELECT
    equipment_value, scenario, tier_seq, tier_label, monthly_fee,
    match_order = min(match_order) OVER (PARTITION BY scenario, equipment_value) AS wins
FROM (SELECT DISTINCT equipment_value FROM reported_months WHERE equipment_value > 0)
JOIN parsed_tiers ON status = 'valid' AND equipment_value BETWEEN range_start AND coalesce(range_end, equipment_value)
