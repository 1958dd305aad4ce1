SELECT
    row_seq, label AS month_label, plate AS license_plate, amount::DOUBLE AS transaction_amount,
    worth::DOUBLE AS equipment_value, equipment_type, equipment_brand, equipment_model, manufacture_year, model_year,
    entry_type, fund,
    (label IS DISTINCT FROM month_label)::INT + (plate <> license_plate)::INT
        + (amount <> transaction_amount)::INT + (worth <> equipment_value)::INT AS changed_cells,
    dropped_copies
FROM (
    SELECT
        charge.*, dropped_copies,
        CASE
            WHEN month_start IS NULL AND year(month_date) BETWEEN 1000 AND 9999 THEN [
                'Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
                'Novembro', 'Dezembro'
            ][month(month_date)] || '/' || year(month_date)
            ELSE charge.month_label
        END AS label,
        coalesce(main.license_plate, charge.license_plate) AS plate,
        coalesce(amounts.recovered, transaction_amount) AS amount,
        coalesce(worths.recovered, equipment_value) AS worth
    FROM ledger_clean AS charge
    JOIN (
        SELECT row_seq, month_date, dropped_copies
        FROM (
            SELECT min(row_seq) AS row_seq, count(*) - 1 AS dropped_copies, * EXCLUDE (row_seq)
            FROM charge_ledger
            GROUP BY ALL
        )
    ) AS firsts ON firsts.row_seq = charge.row_seq
    LEFT JOIN month_calendar ON month_calendar.month_label = charge.month_label
    LEFT JOIN plate_spelling_variants AS spelling ON spelling.license_plate = charge.license_plate
    LEFT JOIN plate_spelling_variants AS main ON main.canonical_plate = spelling.canonical_plate AND main.is_main
    LEFT JOIN money_text_recovery AS amounts
        ON amounts.row_seq = charge.row_seq AND amounts.column_name = 'transaction_amount'
    LEFT JOIN money_text_recovery AS worths
        ON worths.row_seq = charge.row_seq AND worths.column_name = 'equipment_value'
)
