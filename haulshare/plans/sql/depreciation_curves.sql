WITH observed AS (
    SELECT
        trimmed(equipment_brand) || ' — ' || trimmed(equipment_model) AS brand_model,
        year_of(month_label)::INT - manufacture_year AS age,
        equipment_value
    FROM ledger_clean
    WHERE equipment_value > 0
)
SELECT
    brand_model,
    count(*) AS observations,
    exp(regr_intercept(ln(equipment_value), age)) AS new_value,
    exp(regr_slope(ln(equipment_value), age)) AS yearly_retention
FROM observed
WHERE age BETWEEN 0 AND 80
GROUP BY brand_model
HAVING count(*) >= 30 AND count(DISTINCT age) > 1
