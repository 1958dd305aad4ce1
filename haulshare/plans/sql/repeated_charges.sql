WITH sets AS (
    SELECT min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq, count(*) AS copies
    FROM charge_ledger
    GROUP BY
        month_label, month_date, license_plate, transaction_amount, equipment_value, equipment_type, equipment_brand,
        equipment_model, manufacture_year, model_year, entry_type, fund, posted_at
)
SELECT sets.*, month_label, license_plate, (transaction_amount * (copies - 1))::DOUBLE AS excess_amount
FROM sets JOIN cleaned_charges ON row_seq = first_row_seq
WHERE copies > 1
