WITH segments AS (
    SELECT DISTINCT equipment_brand, entry_type, label_year, unnest([NULL, 'FAP']) AS without_fund FROM reported_months
)
SELECT
    json_merge_patch('{}', to_json(s))::VARCHAR AS view_name,
    if(count(license_plate) > 0, 'ok', 'empty') AS status,
    HEADLINE_FIGURES
FROM segments s
LEFT JOIN priced_months m
    ON (m.equipment_brand, m.entry_type, m.label_year) = (s.equipment_brand, s.entry_type, s.label_year)
    AND NOT coalesce(fund = without_fund, false)
GROUP BY view_name
