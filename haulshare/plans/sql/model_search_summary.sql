WITH models AS (
    SELECT DISTINCT equipment_model FROM priced_months
), designations AS (
    SELECT DISTINCT upper(parts.word) AS word, parts.number
    FROM (
        SELECT regexp_extract(equipment_model, '^[^A-Za-z0-9]*([A-Za-z]+)[ -]*([0-9]+)', ['word', 'number']) AS parts
        FROM models
    )
    WHERE parts.word != ''
), found AS MATERIALIZED (
    SELECT word || ' ' || number AS view_name, equipment_model
    FROM designations JOIN models ON contains(equipment_model, number) AND contains(upper(equipment_model), word)
    WHERE regexp_matches(equipment_model, word || '[ -]*' || number, 'i')
)
SELECT view_name, 'ok' AS status, HEADLINE_FIGURES
FROM found JOIN priced_months USING (equipment_model)
GROUP BY view_name
