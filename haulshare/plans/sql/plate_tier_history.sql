WITH marked AS (
    SELECT
        license_plate, month_start, tier, current_payment, simulated_payment,
        lag(tier) OVER by_month AS tier_before,
        NOT coalesce(tier_before = tier AND date_diff('month', lag(month_start) OVER by_month, month_start) = 1, false)
            AS opens_spell
    FROM reported_months JOIN month_calendar USING (month_label)
    WHERE month_start IS NOT NULL
    WINDOW by_month AS (PARTITION BY license_plate ORDER BY month_start)
), numbered AS (
    SELECT *, sum(opens_spell::INT) OVER (PARTITION BY license_plate ORDER BY month_start) AS spell FROM marked
)
SELECT
    license_plate,
    min(month_start) AS first_month,
    max(month_start) AS last_month,
    tier,
    max(tier_before) FILTER (opens_spell) AS previous_tier,
    count(*) AS months,
    sum(current_payment)::DOUBLE AS current_total,
    sum(simulated_payment)::DOUBLE AS simulated_total
FROM numbered
GROUP BY license_plate, spell, tier
