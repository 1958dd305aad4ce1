WITH sides AS (
    SELECT month_label, fund, transaction_amount AS booked, 0 AS reported, fund IS DISTINCT FROM reported_fund AS moved
    FROM attributed_charges
    UNION ALL
    SELECT month_label, reported_fund, 0, transaction_amount, false FROM attributed_charges
)
SELECT
    month_label,
    fund,
    sum(booked)::DOUBLE AS booked_amount,
    sum(reported)::DOUBLE AS reported_amount,
    sum(reported - booked)::DOUBLE AS gap,
    count(*) FILTER (moved) AS charges_moved_out
FROM sides
WHERE month_label IS NOT NULL
GROUP BY ALL
