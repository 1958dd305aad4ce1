SELECT * REPLACE (current_payment::DOUBLE AS current_payment, equipment_value::DOUBLE AS equipment_value)
FROM rolled_up_months
