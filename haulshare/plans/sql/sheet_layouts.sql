-- Every registry sheet with the position of each field: the best alias, and of equal headers the rightmost.
WITH titles AS (
    SELECT sheet_id, position::INT AS position, lower(trimmed(header)) AS title
    FROM (SELECT sheet_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS position FROM registry_sheets)
), aliases (field, spellings) AS (
    VALUES
        ('plate', ['placa', 'license_plate', 'license plate']),
        ('value', ['valor_equipamento', 'valor equipamento', 'equipment_value', 'valor fipe', 'fipe']),
        ('made', ['ano fabricação', 'ano fabricacao', 'manufacture_year']),
        ('model', ['ano modelo', 'model_year']),
        ('chassis', ['chassi'])
), chosen AS (
    SELECT sheet_id, field, position
    FROM titles JOIN aliases ON list_contains(spellings, title)
    QUALIFY row_number() OVER (PARTITION BY sheet_id, field ORDER BY list_position(spellings, title), position DESC) = 1
)
SELECT
    sheet_id,
    modified_at,
    headers IS NULL AS unreadable,
    max(position) FILTER (field = 'plate') AS plate_col,
    max(position) FILTER (field = 'value') AS value_col,
    max(position) FILTER (field = 'made') AS manufacture_year_col,
    max(position) FILTER (field = 'model') AS model_year_col,
    max(position) FILTER (field = 'chassis') AS chassis_col
FROM registry_sheets LEFT JOIN chosen USING (sheet_id)
GROUP BY ALL
