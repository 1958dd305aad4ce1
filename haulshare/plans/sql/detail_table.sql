SELECT
    month_label, license_plate, equipment_type, equipment_brand, equipment_model,
    'R$ ' || round(equipment_value, 2) AS equipment_value,
    'R$ ' || round(current_payment, 2) AS current_payment,
    tier,
    'R$ ' || simulated_payment || '.00' AS simulated_payment,
    'R$ ' || round(difference, 2) AS difference
FROM reported_months
