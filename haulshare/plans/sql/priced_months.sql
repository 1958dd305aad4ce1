-- All asset-months under the default tariff, before any filter.
SELECT
    *,
    year_of(month_label) AS label_year,
    CASE
        WHEN equipment_value <= 0 THEN 'Sem Valor Definido'
        WHEN equipment_value <= 300000 THEN 'Até R$ 300k'
        ELSE 'R$ 301k ao Infinito'
    END AS tier,
    CASE WHEN equipment_value <= 0 THEN 0 WHEN equipment_value <= 300000 THEN 80 ELSE 350 END AS simulated_payment,
    simulated_payment - current_payment AS difference,
    trimmed(equipment_brand) || ' — ' || trimmed(equipment_model) AS brand_model
FROM rolled_up_months
