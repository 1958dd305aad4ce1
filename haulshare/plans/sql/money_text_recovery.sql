WITH cells AS (
    SELECT
        row_seq,
        unnest(['transaction_amount', 'equipment_value']) AS column_name,
        unnest([transaction_amount, equipment_value]) AS raw_text
    FROM charge_ledger
), unread AS (
    SELECT
        *,
        replace(replace(raw_text, 'R$', ''), ' ', '') AS bare,
        if(bare LIKE '%,%', replace(replace(bare, '.', ''), ',', '.'), bare) AS dotted
    FROM cells
    WHERE given(raw_text) IS NOT NULL AND as_number(raw_text) IS NULL
)
SELECT row_seq, column_name, raw_text, as_money(dotted)::DOUBLE AS recovered FROM unread
