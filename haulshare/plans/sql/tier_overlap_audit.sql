SELECT
    t.tier_seq, t.scenario, t.tier_label,
    count(wins) AS rows_in_range,
    count(*) FILTER (wins) AS rows_won,
    count(*) FILTER (NOT wins) AS rows_hidden,
    (rows_won * t.monthly_fee)::DOUBLE AS revenue
FROM parsed_tiers t
LEFT JOIN (SELECT tier_seq, wins FROM tier_matches JOIN reported_months USING (equipment_value)) m USING (tier_seq)
WHERE status = 'valid'
GROUP BY t.tier_seq, t.scenario, t.tier_label, t.monthly_fee
