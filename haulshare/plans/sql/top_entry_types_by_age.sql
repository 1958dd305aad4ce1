WITH dearest AS (
    SELECT
        age_bucket,
        entry_type,
        (row_number() OVER (PARTITION BY age_bucket ORDER BY sum(current_payment) DESC, entry_type))::INT AS entry_rank,
        sum(current_payment) AS paid
    FROM reported_months
    WHERE fleet_age IS NOT NULL
    GROUP BY age_bucket, entry_type
    QUALIFY entry_rank <= 3
)
SELECT
    age_bucket, entry_type, entry_rank,
    paid::DOUBLE AS payment_total,
    round_even(paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY entry_type), 0)::DOUBLE * 100 * 10, 0) / 10
        AS share_pct
FROM dearest
