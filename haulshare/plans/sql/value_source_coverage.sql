SELECT
    month_label,
    value_source,
    count(*) AS charges,
    count(DISTINCT license_plate) AS plates,
    sum(transaction_amount)::DOUBLE AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY month_label) * 100 AS share_pct
FROM enriched_charges
WHERE month_label IS NOT NULL
GROUP BY month_label, value_source
