-- The hand-typed tiers, parsed and validated. Money is still decimal.
WITH bare AS (
    SELECT tier_seq, scenario, tier_label, replace(replace(COLUMNS('^(range_|monthly_)'), 'R$', ''), ' ', '')
    FROM tariff_tiers
), dotted AS (
    SELECT
        tier_seq, scenario, tier_label,
        if(range_start LIKE '%,%', replace(replace(range_start, '.', ''), ',', '.'), range_start) AS start_text,
        if(range_end LIKE '%,%', replace(replace(range_end, '.', ''), ',', '.'), range_end) AS end_text,
        if(monthly_fee LIKE '%,%', replace(replace(monthly_fee, '.', ''), ',', '.'), monthly_fee) AS fee_text
    FROM bare
), checked AS (
    SELECT
        tier_seq,
        scenario,
        coalesce(nullif(trimmed(tier_label), ''), 'Faixa sem nome') AS tier_label,
        as_money(start_text) AS range_start,
        as_money(end_text) AS range_end,
        coalesce(as_money(fee_text), 0) AS monthly_fee,
        CASE
            WHEN range_start IS NULL THEN 'bad_start'
            WHEN range_end < range_start THEN 'end_below_start'
            ELSE 'valid'
        END AS status
    FROM dotted
)
SELECT
    *,
    if(status = 'valid', row_number() OVER (PARTITION BY scenario, status ORDER BY range_start, tier_seq), NULL)::INT
        AS match_order
FROM checked
