WITH charged AS (
    SELECT
        month_label,
        count(*) FILTER (fund = 'FAP' AND equipment_type = 'CAVALO') AS ledger_tractors,
        coalesce(sum(current_payment) FILTER (fund = 'FAP'), 0)::DOUBLE AS ledger_total
    FROM rolled_up_months
    GROUP BY month_label
)
SELECT
    month_label, tractor_count, ledger_tractors,
    ledger_tractors - tractor_count AS tractor_gap,
    shared_cost + participation AS entered_total,
    ledger_total,
    bill_amount,
    if(ledger_tractors > 0, entered_total / ledger_tractors, 0) AS recomputed_bill
FROM monthly_bill JOIN charged USING (month_label)
