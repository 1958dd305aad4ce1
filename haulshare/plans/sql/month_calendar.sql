WITH labels AS (
    SELECT DISTINCT
        month_label,
        split_part(month_label, '/', 1) AS head,
        split_part(month_label, '/', 2) AS tail,
        len(string_split(month_label, '/')) = 2 AS one_slash,
        [
            'Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
            'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'
        ] AS month_names
    FROM cleaned_charges
    WHERE month_label IS NOT NULL
), parsed AS (
    SELECT
        month_label,
        one_slash AND regexp_full_match(trimmed(tail), '[+-]?[0-9]{1,9}') AS sortable,
        if(sortable, TRY_CAST(trimmed(tail) AS INT), 9999) AS sort_year,
        if(sortable, coalesce(list_position(month_names, trimmed(head)), 0), 0) AS sort_month,
        one_slash AND list_contains(month_names, head) AND regexp_full_match(tail, '[1-9][0-9]{3}') AS flawless
    FROM labels
)
SELECT
    month_label, sort_year, sort_month,
    (row_number() OVER (ORDER BY sort_year, sort_month, month_label))::INT AS month_position,
    year_of(month_label) AS label_year,
    CASE WHEN flawless THEN make_date(sort_year, sort_month, 1) END AS month_start
FROM parsed
