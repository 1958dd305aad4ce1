-- Every reported asset-month under every scenario. Money is still decimal.
WITH expanded AS (
    SELECT *, unnest((SELECT list(DISTINCT scenario) FROM tariff_tiers)) AS scenario FROM reported_months
)
SELECT
    e.*,
    coalesce(tier_label, if(e.equipment_value > 0, 'Fora da Faixa', 'Sem Valor Definido')) AS new_tier,
    coalesce(monthly_fee, 0) AS new_fee,
    new_fee - current_payment AS new_difference,
    tier_seq
FROM expanded e LEFT JOIN tier_matches m ON wins AND m.scenario = e.scenario AND m.equipment_value = e.equipment_value
