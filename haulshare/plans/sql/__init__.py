"""Reference implementations of the queries in plain DuckDB SQL over the input tables, used to verify the Spark plans.

Each ``NAME.sql`` is a single SELECT, written for clarity rather than scale. It may select from another file by name,
apply the macros below to a column, and use the ``HEADLINE_FIGURES`` placeholder for summary metrics of its priced rows.
"""

import re
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NULL_MARKERS = (
    "'', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)

_SUMMARY_METRICS = """
    count(license_plate) AS asset_months,
    count(DISTINCT license_plate) AS plates,
    (SELECT count(DISTINCT license_plate) FROM rolled_up_months) AS base_plates,
    coalesce(avg(equipment_value) FILTER (equipment_value > 0), 0)::DOUBLE AS mean_value,
    coalesce(sum(current_payment), 0)::DOUBLE AS current_total,
    coalesce(sum(simulated_payment), 0)::DOUBLE AS simulated_total,
    coalesce(sum(difference), 0)::DOUBLE AS difference_total,
    coalesce(difference_total / nullif(current_total, 0) * 100, 0) AS change_pct,
    count(*) FILTER (difference < 0) AS cheaper,
    count(*) FILTER (difference > 0) AS dearer,
    count(*) FILTER (tier = 'Sem Valor Definido') AS unvalued
"""

# Macros are expanded in order, so each may reference those defined after it.
_MACROS = {
    "lower_fence_of": "round(quantile_cont(CELL, 0.25) - 1.5 * spread_of(CELL), 6)",
    "upper_fence_of": "round(quantile_cont(CELL, 0.75) + 1.5 * spread_of(CELL), 6)",
    "spread_of": "quantile_cont(CELL, 0.75) - quantile_cont(CELL, 0.25)",
    "year_of": "nullif(regexp_extract(CELL, '/([0-9]{4})$', 1), '')",
    "bucket_of": (
        "CASE WHEN CELL <= 2 THEN '0 a 2 anos' WHEN CELL <= 5 THEN '3 a 5 anos' WHEN CELL <= 8 THEN '6 a 8 anos' "
        "WHEN CELL <= 12 THEN '9 a 12 anos' WHEN CELL > 12 THEN '13+ anos' ELSE 'Não informado' END"
    ),
    "as_money": "CASE WHEN as_number(CELL) IS NOT NULL THEN TRY_CAST(trimmed(CELL) AS DECIMAL(24, 6)) END",
    "as_number": (
        f"CASE WHEN regexp_full_match(trimmed(CELL), '{_NUMBER_PATTERN}') AND abs(TRY_CAST(trimmed(CELL) AS DOUBLE)) < 1e12 "
        "THEN TRY_CAST(trimmed(CELL) AS DOUBLE) END"
    ),
    # DuckDB uppercases one character at a time, whereas Unicode full case mapping turns ß into SS.
    "as_code": "CASE WHEN given(CELL) IS NOT NULL THEN upper(replace(trimmed(CELL), 'ß', 'ss')) END",
    "given": f"CASE WHEN CELL NOT IN ({_NULL_MARKERS}) THEN CELL END",
    "trimmed": f"regexp_replace(CELL, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
}


def names() -> list[str]:
    """Return the sorted names of all SQL files, without the extension."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in _resolve_ctes(name).items()
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}".replace(
        "HEADLINE_FIGURES", _SUMMARY_METRICS
    )
    for macro, body in _MACROS.items():
        sql = re.sub(
            rf"\b{macro}\((\w+)\)",
            lambda match, body=body: f"({body.replace('CELL', match[1])})",
            sql,
        )
    return sql


def _resolve_ctes(name: str) -> dict[str, str]:
    """Return the SQL of the named query and its transitive dependencies, keyed by name in dependency order."""
    query = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if (files(__name__) / f"{source}.sql").is_file():
            ctes |= _resolve_ctes(source)
    return ctes | {name: query}
