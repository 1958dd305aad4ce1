WITH offered AS (
    SELECT DISTINCT
        unnest([
            'YEAR', 'MONTH', 'EQUIP_VAL_BUCKET', 'FUNDO', 'LICENSE_PLATE',
            'EQUIPMENT_TYPE', 'EQUIPMENT_BRAND', 'EQUIPMENT_MODEL', 'ENTRY_TYPE'
        ]) AS field_name,
        unnest([
            label_year, month_label, tier, fund, license_plate,
            equipment_type, equipment_brand, equipment_model, entry_type
        ]) AS option_value
    FROM priced_months
)
SELECT
    field_name,
    option_value,
    row_number() OVER (PARTITION BY field_name ORDER BY month_position, option_value) AS option_position
FROM offered LEFT JOIN month_calendar ON field_name = 'MONTH' AND month_label = option_value
WHERE option_value IS NOT NULL
