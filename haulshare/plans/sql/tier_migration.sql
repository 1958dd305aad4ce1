SELECT
    scenario,
    tier AS from_tier,
    new_tier AS to_tier,
    count(*) AS asset_months,
    count(DISTINCT license_plate) AS plates,
    sum(new_fee - simulated_payment)::DOUBLE AS fee_change
FROM scenario_prices
GROUP BY ALL
