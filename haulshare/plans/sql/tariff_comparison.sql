WITH listed AS (
    SELECT scenario, count(match_order) AS valid_tiers, count(*) - count(match_order) AS rejected_tiers
    FROM parsed_tiers
    GROUP BY scenario
)
SELECT
    scenario, valid_tiers, rejected_tiers,
    coalesce(sum(current_payment), 0)::DOUBLE AS current_total,
    coalesce(sum(new_fee), 0)::DOUBLE AS simulated_total,
    coalesce(sum(new_difference), 0)::DOUBLE AS difference_total,
    coalesce(difference_total / nullif(current_total, 0) * 100, 0) AS change_pct,
    count(*) FILTER (new_difference < 0) AS cheaper,
    count(*) FILTER (new_difference > 0) AS dearer,
    count(*) FILTER (equipment_value <= 0) AS unvalued,
    count(*) FILTER (equipment_value > 0 AND tier_seq IS NULL) AS out_of_range
FROM listed LEFT JOIN scenario_prices USING (scenario)
GROUP BY scenario, valid_tiers, rejected_tiers
