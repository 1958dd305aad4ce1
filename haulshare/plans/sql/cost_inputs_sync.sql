SELECT
    coalesce(m.month_label, c.month_label) AS month_label,
    CASE WHEN c.month_label IS NULL THEN 'added' WHEN m.month_label IS NULL THEN 'dropped' ELSE 'kept' END
        AS sync_action,
    coalesce(tractor_count, 0) AS tractor_count,
    if(isfinite(shared_cost), shared_cost, 0) AS shared_cost,
    if(isfinite(participation), participation, 0) AS participation
FROM month_calendar m FULL JOIN cost_inputs c ON c.month_label = m.month_label
