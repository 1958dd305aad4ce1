WITH amounts AS (
    SELECT row_seq, license_plate, fund, entry_type, transaction_amount::DOUBLE AS transaction_amount
    FROM cleaned_charges
    WHERE amount_read
), limits AS (
    SELECT
        fund,
        entry_type,
        lower_fence_of(transaction_amount) AS lower_fence,
        upper_fence_of(transaction_amount) AS upper_fence
    FROM amounts
    GROUP BY fund, entry_type
    HAVING count(*) >= 4
)
SELECT a.*, lower_fence, upper_fence
FROM amounts a JOIN limits l ON l.fund IS NOT DISTINCT FROM a.fund AND l.entry_type = a.entry_type
WHERE transaction_amount NOT BETWEEN lower_fence AND upper_fence
