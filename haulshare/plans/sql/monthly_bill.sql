WITH figures AS (
    SELECT
        month_label,
        month_position,
        coalesce(tractor_count, 0) AS tractor_count,
        if(isfinite(shared_cost), shared_cost, 0) AS shared_cost,
        if(isfinite(participation), participation, 0) AS participation
    FROM month_calendar LEFT JOIN cost_inputs USING (month_label)
)
SELECT *, if(tractor_count > 0, (shared_cost + participation) / tractor_count, 0) AS bill_amount FROM figures
