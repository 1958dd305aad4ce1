WITH tiers AS (
    SELECT
        tier,
        count(*) AS n,
        sum(simulated_payment) AS revenue,
        CASE WHEN tier <> 'Sem Valor Definido' THEN count(*) END AS valued
    FROM reported_months
    GROUP BY tier
)
SELECT
    tier,
    n AS asset_months,
    revenue::DOUBLE AS simulated_revenue,
    n / sum(n) OVER () * 100 AS share_pct,
    valued / sum(valued) OVER () * 100 AS valued_share_pct,
    -- The default tiers' labels happen to sort in display order.
    (row_number() OVER (ORDER BY tier))::INT AS tier_position
FROM tiers
