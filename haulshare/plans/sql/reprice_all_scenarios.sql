SELECT
    scenario, month_label, license_plate,
    equipment_value::DOUBLE AS equipment_value,
    current_payment::DOUBLE AS current_payment,
    new_tier AS tier,
    new_fee::DOUBLE AS simulated_payment,
    new_difference::DOUBLE AS difference
FROM scenario_prices
