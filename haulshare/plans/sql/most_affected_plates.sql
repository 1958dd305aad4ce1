WITH years AS (
    SELECT
        scenario, label_year, license_plate,
        count(*) AS months,
        sum(current_payment) AS paid,
        sum(new_difference) AS change
    FROM scenario_prices
    GROUP BY ALL
)
SELECT
    scenario, label_year, license_plate,
    if(change > 0, 'dearer', 'cheaper') AS direction,
    (row_number() OVER (PARTITION BY scenario, label_year, change > 0 ORDER BY abs(change) DESC, license_plate))::INT
        AS plate_rank,
    months,
    paid::DOUBLE AS current_total,
    change::DOUBLE AS difference_total
FROM years
WHERE change <> 0
QUALIFY plate_rank <= 20
