SELECT * REPLACE (
    current_payment::DOUBLE AS current_payment,
    equipment_value::DOUBLE AS equipment_value,
    simulated_payment::DOUBLE AS simulated_payment,
    difference::DOUBLE AS difference
)
FROM reported_months
