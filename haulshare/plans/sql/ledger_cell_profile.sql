WITH cells AS (
    SELECT column_name, cell, given(cell) AS kept, as_number(cell) AS figure
    FROM (SELECT * EXCLUDE (row_seq, month_date, posted_at) FROM charge_ledger)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), text_columns AS (
    SELECT unnest([
        'month_label', 'license_plate', 'transaction_amount', 'equipment_value', 'equipment_type', 'equipment_brand',
        'equipment_model', 'manufacture_year', 'model_year', 'entry_type', 'fund'
    ]) AS column_name
)
SELECT
    t.column_name,
    count(c.column_name) - count(cell) AS null_cells,
    count(cell) - count(kept) AS marked_cells,
    count(figure) AS number_cells,
    count(kept) - count(figure) AS text_cells,
    count(DISTINCT kept) AS distinct_texts,
    coalesce(max(length(kept)), 0)::INT AS longest
FROM text_columns t LEFT JOIN cells c ON c.column_name = t.column_name
GROUP BY t.column_name
