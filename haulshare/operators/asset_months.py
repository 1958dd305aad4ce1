"""Rolling charges up to asset-months, the one row per month and plate that every report reads.

The result is that of filling every charge's blanks and then grouping, but the work is done the other way round.
Charges are first reduced to *summaries*, which combine in any order and so are aggregated before the shuffle. Blanks
are filled afterwards, when even a plate with a third of the ledger is down to one row per month label. Stored
summaries also let later charges be merged in without reading the earlier ones again.

A large ledger is shuffled once, by plate, into tasks that grow in number with it. Only the charges of crowded plates
are aggregated before that; the other plates have hardly more charges than months. Recurring labels and years travel
as numbers.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    min_by,
    nullif,
    when,
)

from haulshare.functions import vehicles
from haulshare.functions.cells import MONEY_TOTAL
from haulshare.operators.codebook import Codebook
from haulshare.operators.grouping import Combine, combine_hot_keys
from haulshare.operators.ledger import (
    LABEL_COLUMNS,
    YEAR_COLUMNS,
    fallback_value,
    with_registry,
)
from haulshare.session import stage, estimate_task_count

KEY = ("month_label", "license_plate")
MONEY_COLUMNS = (*KEY, "current_payment", "equipment_value")
# Columns stored in persisted tables. Age depends on the year of the read, so ``with_ages`` adds it at read time.
COLUMNS_WITHOUT_AGE = (
    *MONEY_COLUMNS,
    "equipment_type",
    "equipment_brand",
    "equipment_model",
    "manufacture_year",
    "model_year",
    "entry_type",
    "fund",
    "fleet_year_base",
)
COLUMNS = (*COLUMNS_WITHOUT_AGE, "fleet_age", "age_bucket")

# Summary columns taken from the earliest charge, even if null, mapped to their source ledger columns.
_FROM_FIRST_CHARGE = {name: name for name in ("equipment_type", *LABEL_COLUMNS)} | {
    f"first_{year}": year for year in YEAR_COLUMNS
}
# Summary columns taken from the earliest charge with a non-null value.
_FROM_FIRST_NON_NULL = {"fund": "fund"} | {
    f"known_{year}": year for year in YEAR_COLUMNS
}
# Summary columns that are dictionary-encoded together because their values recur in the same combinations.
_DICTIONARY_COLUMN_GROUPS = (
    ("month_label", "entry_type", "fund", "has_blank_value"),
    ("equipment_type", "equipment_brand", "equipment_model"),
    tuple(f"{prefix}_{year}" for prefix in ("first", "known") for year in YEAR_COLUMNS),
)
# Sample size for finding hot plates and frequent values, as a fraction of one task's charges. Does not affect results.
_SAMPLE_FRACTION = 0.25


def build(
    ledger: DataFrame,
    registry: DataFrame,
    as_of_year: int | None = None,
    order: Column | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """The asset-months of a cleaned ledger. A large one is read at once, to find its common plates and values.

    Args:
        as_of_year: the year at which ages are taken; this year by default.
        order: what makes one charge earlier than another; ``row_seq`` by default.
        split_by: ``fund``, ``entry_type`` or both, to give each its own row instead of crediting a month's whole
            payment to the first.
    """
    num_tasks = estimate_task_count(ledger, registry)
    charges = _charges_as_summaries(ledger, order, split_by)
    if num_tasks is None:
        summaries = combine(charges, split_by=split_by)
    else:
        summaries = _merge_by_plate(
            charges, partial(combine, split_by=split_by), num_tasks
        )
        # Co-partition the registry, or Spark might reshuffle the summaries to match its partitioning.
        registry = registry.repartition(num_tasks, "license_plate")
    return select_asset_months(with_ages(fill(summaries, registry), as_of_year))


def summarise(
    ledger: DataFrame, order: Column | None = None, split_by: Sequence[str] = ()
) -> DataFrame:
    """Return one summary per month label and plate. Null months are kept because their values are used to backfill."""
    return combine(_charges_as_summaries(ledger, order, split_by), split_by=split_by)


def summarise_money(ledger: DataFrame) -> DataFrame:
    """Return summaries without attribute columns, for ``fill_values``. They need much less storage."""
    return combine(ledger.select(*_money_values()))


def combine(
    summaries: DataFrame, *extra_aggregates: Column, split_by: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries by month label and plate, dropping columns outside the summary schema."""
    available_cols = set(summaries.columns) - set(split_by)
    aggregates = [
        aggregate
        for name, aggregate in _summary_aggregates().items()
        if name in available_cols
    ]
    # Group by plate first so the sort-based aggregation resolves most comparisons from the key prefix.
    return summaries.groupBy("license_plate", "month_label", *split_by).agg(
        *aggregates, *extra_aggregates
    )


def fill(summaries: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the backfilled equipment value and years. The input must include all summaries for each plate.

    The result is partitioned by plate, so downstream steps that group by plate need no further shuffle.
    """
    filled = _with_plate_value_and_registry(summaries, registry).select(
        *summaries.columns, _filled_value(), *_filled_years()
    )
    return filled.withColumn(
        "fleet_year_base",
        vehicles.base_year(col("model_year"), col("manufacture_year")),
    )


def with_ages(asset_months: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Add or replace ``fleet_age`` and ``age_bucket`` for ``as_of_year``, which defaults to the current year."""
    age, bucket = _age_columns(date.today().year if as_of_year is None else as_of_year)
    return asset_months.withColumn("fleet_age", age).withColumn("age_bucket", bucket)


def fill_values(summaries: DataFrame, registry: DataFrame) -> DataFrame:
    """Like ``fill``, but add only the ``equipment_value``."""
    return _with_plate_value_and_registry(summaries, registry).select(
        *summaries.columns, _filled_value()
    )


def select_asset_months(
    filled: DataFrame, columns: Sequence[Column | str] = COLUMNS
) -> DataFrame:
    """The asset-months among filled summaries, without the columns that only serve merging."""
    return filled.filter("month_label IS NOT NULL").select(*columns)


def _charges_as_summaries(
    ledger: DataFrame, order: Column | None, split_by: Sequence[str]
) -> DataFrame:
    """Project each charge to the summary schema."""
    order = col("row_seq") if order is None else order
    seq_cols = [
        when(isnotnull(source), order).alias(f"{name}_seq")
        for name, source in _FROM_FIRST_NON_NULL.items()
    ]
    extra_keys = [
        name
        for name in split_by
        if name not in _FROM_FIRST_CHARGE | _FROM_FIRST_NON_NULL
    ]
    return ledger.select(
        *_money_values(),
        *_attribute_values(),
        order.alias("first_seq"),
        *seq_cols,
        *extra_keys,
    )


def _merge_by_plate(charges: DataFrame, merge: Combine, num_tasks: int) -> DataFrame:
    """Return ``merge(charges)`` in ``num_tasks`` partitions by plate, using one shuffle of dictionary-encoded rows."""
    dictionary_cols = [name for group in _DICTIONARY_COLUMN_GROUPS for name in group]
    sample = stage(
        charges.select("license_plate", *dictionary_cols).sample(
            _SAMPLE_FRACTION / num_tasks, seed=0
        )
    )
    pre_aggregated = combine_hot_keys(
        charges, ["license_plate"], merge, num_tasks, counted=sample
    )
    codebook = Codebook(sample, _DICTIONARY_COLUMN_GROUPS)

    # Null out sequence numbers equal to ``first_seq`` for the shuffle and restore them afterwards.
    sparse_seqs = {
        f"{name}_seq": nullif(f"{name}_seq", "first_seq")
        for name in _FROM_FIRST_NON_NULL
    }
    restored_seqs = {
        f"{name}_seq": when(isnotnull(name), coalesce(f"{name}_seq", "first_seq"))
        for name in _FROM_FIRST_NON_NULL
    }
    shuffled = codebook.encode(pre_aggregated.withColumns(sparse_seqs)).repartition(
        num_tasks, "license_plate"
    )
    return merge(codebook.decode(shuffled).withColumns(restored_seqs))


def _with_plate_value_and_registry(
    summaries: DataFrame, registry: DataFrame
) -> DataFrame:
    plate_value = F.max("stated_value").over(Window.partitionBy("license_plate"))
    return with_registry(summaries.withColumn("plate_value", plate_value), registry)


# The expressions below are cached because building one takes hundreds of calls into the JVM.


@cache
def _money_values() -> list[Column]:
    return [
        *map(col, KEY),
        col("transaction_amount").alias("current_payment"),
        col("equipment_value").alias("stated_value"),
        (col("equipment_value") <= 0).alias("has_blank_value"),
    ]


@cache
def _attribute_values() -> list[Column]:
    return [
        col(source).alias(name)
        for name, source in (_FROM_FIRST_CHARGE | _FROM_FIRST_NON_NULL).items()
    ]


@cache
def _summary_aggregates() -> dict[str, Column]:
    aggregates = {
        "current_payment": F.sum("current_payment").cast(MONEY_TOTAL),
        "stated_value": F.max("stated_value"),
        "has_blank_value": bool_or("has_blank_value"),
        "first_seq": F.min("first_seq"),
        **{name: min_by(name, "first_seq") for name in _FROM_FIRST_CHARGE},
        **{f"{name}_seq": F.min(f"{name}_seq") for name in _FROM_FIRST_NON_NULL},
        **{name: min_by(name, f"{name}_seq") for name in _FROM_FIRST_NON_NULL},
    }
    return {name: aggregate.alias(name) for name, aggregate in aggregates.items()}


@cache
def _filled_value() -> Column:
    # The fallback is never below the month's stated values, so it is the monthly maximum if any charge lacks a value.
    fallback = when(col("has_blank_value"), fallback_value(col("plate_value")))
    return coalesce(fallback, "stated_value").alias("equipment_value")


@cache
def _filled_years() -> list[Column]:
    def fill_year(name: str) -> Column:
        # The registry year backfills the first charge, so it takes precedence over years from later charges.
        first_year = col(f"first_{name}")
        return coalesce(
            when(first_year > 0, first_year), f"registry_{name}", f"known_{name}"
        ).alias(name)

    return [fill_year(name) for name in YEAR_COLUMNS]


@cache
def _age_columns(as_of_year: int) -> tuple[Column, Column]:
    return vehicles.age(col("fleet_year_base"), as_of_year), vehicles.age_bucket(
        col("fleet_age")
    )
