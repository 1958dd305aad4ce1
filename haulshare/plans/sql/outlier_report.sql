WITH points (series, line, period, item, measure) AS (
    SELECT 'Distribuição por Faixa (Pie)', NULL, 'Acumulado', tier, asset_months::DOUBLE FROM tier_distribution
    UNION ALL
    SELECT fund || ' — Quantidade por Faixa e Mês', tier, month_label, tier, asset_months FROM fund_tier_composition
    UNION ALL
    SELECT fund || ' — Composição por Faixa', tier, month_label, tier, share_pct FROM fund_tier_composition
    UNION ALL
    SELECT fund || ' — Top 10 Marcas/Equipamentos', NULL, period, brand_model, share_pct
    FROM top_models_by_slice JOIN drilldown_choices USING (fund)
    WHERE period = 'Acumulado' AND choice_kind = 'tier' AND choice_position = 1 AND choice = tier
    UNION ALL
    SELECT 'Distribuição da Frota por Faixa de Idade', NULL, 'Acumulado', age_bucket, plates FROM fleet_age_report
), limits AS (
    SELECT series, line, lower_fence_of(measure) AS lower_fence, upper_fence_of(measure) AS upper_fence
    FROM points
    GROUP BY series, line
    HAVING line IS NULL OR count(*) >= 4
)
SELECT p.series, period, item, measure, lower_fence, upper_fence
FROM points p JOIN limits l ON l.series = p.series AND l.line IS NOT DISTINCT FROM p.line
WHERE measure NOT BETWEEN lower_fence AND upper_fence
