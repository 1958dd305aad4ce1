WITH factors AS (
    SELECT scenario, label_year, sum(current_payment)::DOUBLE / nullif(sum(new_fee), 0)::DOUBLE AS scale_factor
    FROM scenario_prices
    GROUP BY ALL
)
SELECT tier_seq, label_year, scenario, monthly_fee, scale_factor, monthly_fee * scale_factor AS break_even_fee
FROM tier_validation JOIN factors USING (scenario)
WHERE status = 'valid'
