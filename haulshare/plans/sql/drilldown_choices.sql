WITH choices AS (
    SELECT DISTINCT
        fund,
        unnest(['tier', 'period', 'period']) AS choice_kind,
        unnest([tier, 'Acumulado', month_label]) AS choice,
        unnest([list_position(['Até R$ 300k', 'R$ 301k ao Infinito', 'Sem Valor Definido'], tier), 0, month_position])
            AS place
    FROM reported_months JOIN month_calendar USING (month_label)
    WHERE fund IN ('FAP', 'DPA')
)
SELECT
    fund, choice_kind, choice,
    (row_number() OVER (PARTITION BY fund, choice_kind ORDER BY place))::INT AS choice_position
FROM choices
