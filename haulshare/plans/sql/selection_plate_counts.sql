WITH months AS (
    SELECT month_label, month_position FROM month_calendar WHERE label_year IS NOT NULL
), selections AS (
    SELECT
        a.month_label AS first_month, b.month_label AS last_month, fund_choice, tier_choice,
        unnest(generate_series(a.month_position, b.month_position)) AS month_position
    FROM
        months a JOIN months b ON a.month_position <= b.month_position,
        unnest(['FAP', 'DPA', 'both', 'all']) AS funds (fund_choice),
        unnest(['Até R$ 300k', 'R$ 301k ao Infinito', 'Sem Valor Definido', 'valued', 'all']) AS tiers (tier_choice)
), chosen AS (
    SELECT month_position, license_plate, fund_choice, tier_choice
    FROM reported_months JOIN months USING (month_label),
        unnest(if(fund IN ('FAP', 'DPA'), [fund, 'both', 'all'], ['all'])) AS funds (fund_choice),
        unnest(if(equipment_value > 0, [tier, 'valued', 'all'], [tier, 'all'])) AS tiers (tier_choice)
)
SELECT
    first_month, last_month, fund_choice, tier_choice,
    count(license_plate) AS asset_months, count(DISTINCT license_plate) AS plates
FROM selections LEFT JOIN chosen USING (month_position, fund_choice, tier_choice)
GROUP BY ALL
