WITH variants AS (
    SELECT DISTINCT scenario, edge_pct::INT AS edge_pct, fee_pct::INT AS fee_pct
    FROM tariff_tiers, generate_series(-20, 20, 2) AS edges (edge_pct), generate_series(-10, 10, 2) AS fees (fee_pct)
), moved AS (
    SELECT
        scenario, edge_pct, fee_pct, match_order,
        if(edge_pct = 0, range_start, round(range_start * (100 + edge_pct) * 0.01, 2)::DECIMAL(24, 6)) AS low,
        if(edge_pct = 0, range_end, round(range_end * (100 + edge_pct) * 0.01, 2)::DECIMAL(24, 6)) AS high,
        if(fee_pct = 0, monthly_fee, round(monthly_fee * (100 + fee_pct) * 0.01, 2)::DECIMAL(24, 6)) AS tier_fee
    FROM variants JOIN parsed_tiers USING (scenario)
    WHERE status = 'valid'
), winners AS (
    SELECT scenario, edge_pct, fee_pct, equipment_value, arg_min(tier_fee, match_order) AS fee
    FROM (SELECT DISTINCT equipment_value FROM reported_months WHERE equipment_value > 0)
    JOIN moved ON equipment_value BETWEEN low AND coalesce(high, equipment_value)
    GROUP BY ALL
)
SELECT
    scenario, edge_pct, fee_pct,
    coalesce(sum(current_payment), 0)::DOUBLE AS current_total,
    coalesce(sum(fee), 0)::DOUBLE AS simulated_total,
    coalesce(sum(coalesce(fee, 0) - current_payment), 0)::DOUBLE AS difference_total,
    coalesce(difference_total / nullif(current_total, 0) * 100, 0) AS change_pct,
    count(*) FILTER (coalesce(fee, 0) < current_payment) AS cheaper,
    count(*) FILTER (coalesce(fee, 0) > current_payment) AS dearer,
    count(*) FILTER (equipment_value <= 0) AS unvalued,
    count(*) FILTER (equipment_value > 0 AND fee IS NULL) AS out_of_range
FROM variants
LEFT JOIN reported_months ON true
LEFT JOIN winners USING (scenario, edge_pct, fee_pct, equipment_value)
GROUP BY scenario, edge_pct, fee_pct
