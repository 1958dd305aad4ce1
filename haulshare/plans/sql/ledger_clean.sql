SELECT * EXCLUDE (amount_read, posted_at)
    REPLACE (transaction_amount::DOUBLE AS transaction_amount, equipment_value::DOUBLE AS equipment_value)
FROM cleaned_charges
