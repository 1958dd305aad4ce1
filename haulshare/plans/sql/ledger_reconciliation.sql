SELECT
    outcome,
    count(row_seq) AS charges,
    count(DISTINCT license_plate) AS plates,
    count(*) FILTER (NOT amount_read) AS unread_amounts,
    coalesce(sum(transaction_amount), 0)::DOUBLE AS amount
FROM (SELECT unnest(['no_month', 'no_year', 'other_fund', 'reported']) AS outcome)
LEFT JOIN attributed_charges ON outcome = CASE
    WHEN month_label IS NULL THEN 'no_month'
    WHEN year_of(month_label) IS NULL THEN 'no_year'
    WHEN reported_fund IN ('FAP', 'DPA') THEN 'reported'
    ELSE 'other_fund'
END
GROUP BY outcome
