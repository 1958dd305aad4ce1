WITH stated AS (
    SELECT license_plate, month_start AS stated_month, max(equipment_value) AS worth
    FROM cleaned_charges JOIN month_calendar USING (month_label)
    WHERE equipment_value > 0 AND month_start IS NOT NULL
    GROUP BY ALL
), dated AS (
    SELECT * FROM reported_months JOIN month_calendar USING (month_label, label_year) WHERE month_start IS NOT NULL
)
SELECT
    d.license_plate,
    month_start,
    equipment_value::DOUBLE AS equipment_value,
    worth::DOUBLE AS latest_value,
    stated_month,
    (CASE WHEN worth IS NULL THEN 0 WHEN worth <= 300000 THEN 80 ELSE 350 END)::DOUBLE AS latest_fee,
    latest_fee - simulated_payment AS fee_change
FROM dated d ASOF LEFT JOIN stated s ON s.license_plate = d.license_plate AND month_start >= stated_month
