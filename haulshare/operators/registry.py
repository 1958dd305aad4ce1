"""Consolidate vehicle registry sheets with differing layouts into one master record of value and years per plate."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    max_by,
    nullif,
    nullifzero,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from haulshare.functions import cells
from haulshare.operators.frames import where_computed
from haulshare.operators.joins import join_lookup, salted_join, prepare_join_side

# Lower-case header aliases for each registry field, in order of preference.
ALIASES = {
    "plate_col": ("placa", "license_plate", "license plate"),
    "value_col": (
        "valor_equipamento",
        "valor equipamento",
        "equipment_value",
        "valor fipe",
        "fipe",
    ),
    "manufacture_year_col": ("ano fabricação", "ano fabricacao", "manufacture_year"),
    "model_year_col": ("ano modelo", "model_year"),
    "chassis_col": ("chassi",),
}

# Plate column values that do not identify a vehicle: blanks, total rows and repeated headers.
INVALID_PLATES = ("", "NAN", "NONE", "TOTAL", "PLACA")

MEASURES = ("equipment_value", "manufacture_year", "model_year")
USABLE = "usable"

_HAS_MEASURE = f"coalesce({', '.join(MEASURES)}) IS NOT NULL"


def resolve_columns(sheets: DataFrame) -> DataFrame:
    """Add the 1-based position of each field in ``headers``, and the sheet's ``status``.

    The first matching alias takes precedence. For duplicate headers, the rightmost is used.
    """
    reversed_headers, positions, status = _layout_columns()
    return (
        sheets.withColumn("_reversed", reversed_headers)
        .withColumns(positions)
        .withColumn("status", status)
        .drop("_reversed")
    )


def skipped_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets excluded from the registry, with the ``reason``."""
    skipped = where_computed(resolve_columns(sheets), col("status") != USABLE)
    return skipped.select("file_path", "sheet_name", col("status").alias("reason"))


def attach_layout(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Inner-join rows to their sheet's field positions and ``modified_at``. Duplicate rows may be dropped."""
    layouts, can_broadcast = prepare_join_side(
        resolve_columns(sheets).select("sheet_id", "modified_at", *ALIASES)
    )
    if can_broadcast:
        return rows.join(layouts, "sheet_id")
    # Identical rows would get the same salt, so deduplicate them first.
    return salted_join(rows.distinct(), layouts, ["sheet_id"], spread_by=["row_no"])


def with_own_layout(rows: DataFrame) -> DataFrame:
    """Add field positions based on each row's ``headers`` column. Each distinct header list is resolved once."""
    layouts = resolve_columns(rows.select("headers").distinct())
    return join_lookup(rows, layouts, ["headers"], spread_by=["file_path", "row_no"])


def read_fields(rows_with_layout: DataFrame) -> DataFrame:
    """Parse the plate, measures and chassis from ``cells``, and keep the rows with a valid plate."""
    return where_computed(
        rows_with_layout.withColumns(_field_columns()), _has_valid_plate()
    )


def valid_rows(rows_with_layout: DataFrame) -> DataFrame:
    """Return the parsed rows that have a valid plate and either a positive value or a year."""
    return where_computed(
        rows_with_layout.withColumns(_field_columns()),
        _has_valid_plate() & expr(_HAS_MEASURE),
    )


@cache
def best_figures() -> list[Column]:
    """Return the aggregates that resolve conflicts by taking the maximum of each measure independently."""
    return [F.max(measure).alias(measure) for measure in MEASURES]


def master(rows: DataFrame) -> DataFrame:
    """Aggregate the parsed ``rows`` into one master record per plate that has a value or a year."""
    return rows.groupBy("license_plate").agg(*best_figures()).filter(_HAS_MEASURE)


def changed_plates(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Return the plates that differ between two master tables, with the ``change``: appeared, changed or vanished."""
    old = old_master.select("license_plate", struct(*MEASURES).alias("old"))
    new = new_master.select("license_plate", struct(*MEASURES).alias("new"))
    change_type = (
        when(isnull("old"), "appeared")
        .when(isnull("new"), "vanished")
        .otherwise("changed")
    )
    diff = old.join(new, "license_plate", "full").filter("NOT old <=> new")
    return diff.select("license_plate", change_type.alias("change"))


def find_conflicts(rows: DataFrame) -> DataFrame:
    """Return the plates with conflicting values or years in the valid ``rows``."""
    value = col("equipment_value")
    distinct_counts = {
        "distinct_values": "equipment_value",
        "distinct_manufacture_years": "manufacture_year",
        "distinct_model_years": "model_year",
    }
    plate_stats = rows.groupBy("license_plate").agg(
        count_distinct("sheet_id").alias("sheets"),
        *(
            count_distinct(measure).alias(name)
            for name, measure in distinct_counts.items()
        ),
        F.min(value).alias("lowest_value"),
        F.max(value).alias("highest_value"),
        max_by(value, when(value.isNotNull(), struct("modified_at", value))).alias(
            "newest_value"
        ),
    )
    return plate_stats.filter(greatest(*distinct_counts) > 1)


def _has_valid_plate() -> Column:
    return ~col("license_plate").isin(*INVALID_PLATES)


@cache
def _layout_columns() -> tuple[Column, dict[str, Column], Column]:
    def find_position(aliases: Sequence[str]) -> Column:
        reversed_position = coalesce(
            *(nullif(array_position("_reversed", alias), lit(0)) for alias in aliases)
        )
        return (size("_reversed") + 1 - reversed_position).cast("int")

    reversed_headers = reverse(
        transform("headers", lambda header: lower(cells.trimmed(header)))
    )
    status = (
        when(isnull("headers"), "unreadable")
        .when(isnull("plate_col"), "no_plate")
        .when(
            coalesce("value_col", "manufacture_year_col", "model_year_col").isNull(),
            "no_measure",
        )
        .otherwise(USABLE)
    )
    return (
        reversed_headers,
        {name: find_position(aliases) for name, aliases in ALIASES.items()},
        status,
    )


@cache
def _field_columns() -> dict[str, Column]:
    def get_cell(position_col: str) -> Column:
        return try_element_at("cells", position_col)

    return {
        "license_plate": cells.code(get_cell("plate_col")),
        "equipment_value": nullifzero(
            greatest(cells.money(get_cell("value_col")), lit(0))
        ),
        "manufacture_year": cells.number(get_cell("manufacture_year_col")),
        "model_year": cells.number(get_cell("model_year_col")),
        "chassis": nullif(cells.code(get_cell("chassis_col")), lit("")),
    }
