"""Conforming, cleaning and enriching the charge ledger, one row per charge."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    least,
    lit,
    nullifzero,
    when,
)

from haulshare.functions import cells
from haulshare.functions.figures import coalesce_zero
from haulshare.functions.vehicles import NO_PLATE, UNKNOWN_LABEL, equipment_class
from haulshare.operators.joins import join_lookup

# Accepted source headers for each column. MONTH holds a date and is never used as the month label.
HEADERS = {
    "month_label": ("MONTH_LABEL",),
    "license_plate": ("PLACA", "LICENSE_PLATE"),
    "transaction_amount": ("VALOR", "TRANSACTION_AMOUNT"),
    "equipment_value": ("Valor Equipamento", "EQUIPMENT_VALUE"),
    "equipment_type": ("Cavalo/Carreta", "EQUIPMENT_TYPE"),
    "equipment_brand": ("Marca", "EQUIPMENT_BRAND"),
    "equipment_model": ("Modelo", "EQUIPMENT_MODEL"),
    "manufacture_year": ("Ano Fabricação", "MANUFACTURE_YEAR"),
    "model_year": ("Ano Modelo", "MODEL_YEAR"),
    "entry_type": ("TIPO_LANCAMENTO", "ENTRY_TYPE"),
    "fund": ("FUNDO",),
}
CHARGE_COLUMNS = tuple(HEADERS)
LABEL_COLUMNS = ("equipment_brand", "equipment_model", "entry_type")
YEAR_COLUMNS = ("manufacture_year", "model_year")

# Default for these columns when they are missing from a file. Other missing columns are null.
DEFAULT_TEXT = "Unknown"
_DEFAULT_TEXT_COLUMNS = (
    "month_label",
    "license_plate",
    "equipment_type",
    *LABEL_COLUMNS,
)

# The two funds that have dedicated reports.
REPORTED_FUNDS = ("FAP", "DPA")


@cache
def column_positions() -> Column:
    """Return the zero-based index of each of ``CHARGE_COLUMNS`` in the ``headers`` array, or null if it is missing.

    Headers must match exactly. If several match, the leftmost is used.
    """

    def find_position(name: str) -> Column:
        positions = [
            nullifzero(array_position("headers", header)) for header in HEADERS[name]
        ]
        return reduce(least, positions) - 1

    return array(*map(find_position, CHARGE_COLUMNS)).cast("array<int>")


def conform(records: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Map raw records to the charge schema and clean them. ``extra_cols`` pass through as the leading columns.

    Each record has its ``cells`` and its file's ``layout``, given by ``column_positions``, so one DataFrame can hold
    files with different headers.
    """
    return clean(records.select(*extra_cols, *_conformed_columns())).select(
        *extra_cols, *CHARGE_COLUMNS
    )


def clean(raw: DataFrame) -> DataFrame:
    """Parse numeric columns, normalise plates, classify equipment and fill in default labels.

    An unparseable amount or value becomes 0; the added ``amount_read`` flag distinguishes such an amount from a real
    zero. Columns other than ``CHARGE_COLUMNS`` pass through.
    """
    parse_exprs, default_exprs = _cleaning_steps()
    return raw.withColumns(parse_exprs).withColumns(default_exprs)


def posted_since(cutoff: datetime) -> Column:
    """Return a predicate for charges posted at or after ``cutoff``. Charges without a timestamp count as earlier."""
    return coalesce(col("posted_at") >= lit(cutoff), lit(False))


def with_registry(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each plate's registry values as ``registry_<column>``. ``df`` must be aggregated to a few rows per plate."""
    prefixed = {name: f"registry_{name}" for name in ("equipment_value", *YEAR_COLUMNS)}
    return df.join(
        registry.select("license_plate", *prefixed).withColumnsRenamed(prefixed),
        "license_plate",
        "left",
    )


def value_source(has_own_value: Column, plate_value: Column) -> Column:
    """Return the source of a charge's equipment value, given the plate's maximum value in the ledger."""
    return (
        when(has_own_value, "own")
        .when(plate_value > 0, "ledger")
        .when(col("registry_equipment_value").isNotNull(), "registry")
        .otherwise("none")
    )


def fallback_value(plate_value: Column) -> Column:
    """Return the fallback for a missing value: the plate's ledger maximum, else the registry value, else null."""
    return when(plate_value > 0, plate_value).otherwise(col("registry_equipment_value"))


def enrich(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Impute missing values from the plate's other charges, then the registry, and missing years from the registry.

    Adds ``value_source``. Plate attributes are first aggregated to one row per plate, so the charges are joined once
    and a skewed placeholder plate is spread over many tasks.
    """
    value = col("equipment_value")
    plate_value = col("plate_value")
    plates = ledger.groupBy("license_plate").agg(
        F.max(value).alias("plate_value"), count("*").alias("plate_rows")
    )
    joined = join_lookup(
        ledger,
        with_registry(plates, registry),
        ["license_plate"],
        spread_by=["row_seq"],
        row_count="plate_rows",
    )
    filled = {
        year: coalesce(when(col(year) > 0, col(year)), f"registry_{year}", year)
        for year in YEAR_COLUMNS
    }
    filled["equipment_value"] = coalesce(
        when(value <= 0, fallback_value(plate_value)), value
    )
    filled["value_source"] = value_source(value > 0, plate_value)
    return joined.withColumns(filled).select(*ledger.columns, "value_source")


@cache
def _conformed_columns() -> list[Column]:
    def extract_column(index: int, name: str) -> Column:
        position = get("layout", index)
        cell = get("cells", position)
        return (
            when(position.isNull(), DEFAULT_TEXT).otherwise(cell)
            if name in _DEFAULT_TEXT_COLUMNS
            else cell
        )

    return [
        extract_column(index, name).alias(name)
        for index, name in enumerate(CHARGE_COLUMNS)
    ]


@cache
def _cleaning_steps() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return separate projections for parsing and defaults, so each cell is parsed once however often it is used."""
    parsers = {
        **dict.fromkeys(("month_label", "fund", *LABEL_COLUMNS), cells.missing_to_null),
        **dict.fromkeys(("license_plate", "equipment_type"), cells.code),
        **dict.fromkeys(("transaction_amount", "equipment_value"), cells.money),
        **dict.fromkeys(YEAR_COLUMNS, cells.number),
    }
    parse_exprs = {name: parse(col(name)) for name, parse in parsers.items()}
    default_exprs = {
        "license_plate": coalesce("license_plate", lit(NO_PLATE)),
        "equipment_type": equipment_class(col("equipment_type")),
        "transaction_amount": coalesce_zero("transaction_amount"),
        "equipment_value": coalesce_zero("equipment_value"),
        "amount_read": isnotnull("transaction_amount"),
        **{name: coalesce(name, lit(UNKNOWN_LABEL)) for name in LABEL_COLUMNS},
    }
    return parse_exprs, default_exprs
