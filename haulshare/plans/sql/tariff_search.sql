-- All three-tier tariffs are spelt out, from the totals of each fee over all values up to each edge.
WITH up_to AS (
    SELECT
        edge, fee,
        count(current_payment) * fee AS revenue,
        count(*) FILTER (current_payment > fee) AS cheaper,
        count(*) FILTER (current_payment < fee) AS dearer,
        coalesce(sum(fee - current_payment) FILTER (current_payment < fee), 0) AS increase
    FROM (FROM generate_series(50000, 1050000, 50000) AS edges (edge), generate_series(10, 600, 10) AS fees (fee))
    LEFT JOIN reported_months ON equipment_value > 0 AND least(equipment_value, 1050000) <= edge
    GROUP BY edge, fee
), single_tiers AS (
    SELECT
        a.edge AS start, b.edge, fee, b.revenue - a.revenue AS revenue, b.cheaper - a.cheaper AS cheaper,
        b.dearer - a.dearer AS dearer, b.increase - a.increase AS increase
    FROM up_to a JOIN up_to b USING (fee)
    WHERE a.edge < b.edge
), fleet AS (
    SELECT
        sum(current_payment) AS paid,
        count(*) FILTER (equipment_value <= 0 AND current_payment > 0) AS free_cheaper,
        count(*) FILTER (equipment_value <= 0 AND current_payment < 0) AS free_dearer,
        coalesce(sum(-current_payment) FILTER (equipment_value <= 0 AND current_payment < 0), 0) AS free_increase
    FROM reported_months
    HAVING count(*) > 0
), levels AS (
    SELECT
        l.revenue + m.revenue + h.revenue AS revenue,
        min({
            'increase': l.increase + m.increase + h.increase,
            'low_edge': l.edge, 'high_edge': m.edge, 'low_fee': l.fee, 'mid_fee': m.fee, 'high_fee': h.fee,
            'cheaper': l.cheaper + m.cheaper + h.cheaper, 'dearer': l.dearer + m.dearer + h.dearer
        }) AS best
    FROM up_to l
    JOIN single_tiers m ON m.start = l.edge AND m.fee >= l.fee
    JOIN single_tiers h ON h.start = m.edge AND h.fee >= m.fee AND h.edge = 1050000
    GROUP BY ALL
), unbeaten AS (
    SELECT revenue, best FROM levels
    WINDOW higher AS (ORDER BY revenue DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(best.increase < min(best.increase) OVER higher, true)
)
SELECT
    (row_number() OVER (ORDER BY revenue))::INT AS tariff_no,
    best.low_edge, best.high_edge, best.low_fee, best.mid_fee, best.high_fee,
    revenue::DOUBLE AS simulated_total,
    coalesce((revenue - paid)::DOUBLE / nullif(paid, 0)::DOUBLE * 100, 0) AS change_pct,
    best.cheaper + free_cheaper AS cheaper,
    best.dearer + free_dearer AS dearer,
    (best.increase + free_increase)::DOUBLE AS increase_total
FROM unbeaten, fleet
