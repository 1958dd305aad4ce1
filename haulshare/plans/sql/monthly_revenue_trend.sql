WITH totals AS (
    SELECT fund, month_start, sum(current_payment) AS paid, sum(simulated_payment) AS fees
    FROM reported_months JOIN month_calendar USING (month_label)
    WHERE fund IN ('FAP', 'DPA') AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT
    t.fund,
    t.month_start,
    t.paid::DOUBLE AS current_total,
    t.fees::DOUBLE AS simulated_total,
    sum(e.fees - e.paid)::DOUBLE AS running_difference,
    (avg(e.paid) FILTER (date_diff('month', e.month_start, t.month_start) < 12))::DOUBLE AS trailing_mean,
    max((t.paid - e.paid)::DOUBLE / nullif(e.paid, 0)::DOUBLE * 100)
        FILTER (date_diff('month', e.month_start, t.month_start) = 12) AS yearly_change_pct
FROM totals t JOIN totals e ON e.fund = t.fund AND e.month_start <= t.month_start
GROUP BY t.fund, t.month_start, t.paid, t.fees
