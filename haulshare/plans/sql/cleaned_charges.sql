-- Every charge with typed cells. Money is still decimal.
SELECT
    row_seq,
    given(month_label) AS month_label,
    coalesce(as_code(license_plate), 'NAN') AS license_plate,
    coalesce(amount, 0) AS transaction_amount,
    coalesce(as_money(equipment_value), 0) AS equipment_value,
    CASE
        WHEN kind IS NULL OR kind IN ('', 'NAN', 'NONE') THEN 'DESCONHECIDO'
        WHEN kind LIKE '%CAV%' THEN 'CAVALO'
        WHEN kind LIKE '%CARRETA%' OR kind LIKE '%SEMI%' THEN 'CARRETA'
        ELSE kind
    END AS equipment_type,
    coalesce(given(equipment_brand), 'Desconhecido') AS equipment_brand,
    coalesce(given(equipment_model), 'Desconhecido') AS equipment_model,
    as_number(manufacture_year) AS manufacture_year,
    as_number(model_year) AS model_year,
    coalesce(given(entry_type), 'Desconhecido') AS entry_type,
    given(fund) AS fund,
    amount IS NOT NULL AS amount_read,
    posted_at
FROM (SELECT *, as_code(equipment_type) AS kind, as_money(transaction_amount) AS amount FROM charge_ledger)
