"""Repair the raw ledger: duplicate rows, amounts stored as text, plate spelling variants and malformed months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)

from haulshare.functions import cells, months
from haulshare.operators import ledger
from haulshare.operators.audits import group_duplicates
from haulshare.operators.joins import join_lookup, prepare_join_side
from haulshare.operators.plates import spelling_variants

_MONEY_COLUMNS = ("transaction_amount", "equipment_value")


def repair_charges(raw: DataFrame) -> DataFrame:
    """Return the cleaned and repaired charges, with ``changed_cells``, ``dropped_copies`` and a ``changes`` array.

    Charges are deduplicated on all columns except ``row_seq``, keeping the first. Amounts that are not plain numbers
    are parsed in Brazilian format, plates take their most frequent spelling, and invalid month labels are derived from
    ``month_date``. All checks run on the unrepaired ledger, so rows that become duplicates through repair are kept.
    """
    deduplicated = group_duplicates(raw).withColumns(
        {"row_seq": col("first_row_seq"), "dropped_copies": col("copies") - 1}
    )
    recovered_cols = {
        f"recovered_{name}": _recover_money(col(name)) for name in _MONEY_COLUMNS
    }
    cleaned = ledger.clean(deduplicated.withColumns(recovered_cols))
    all_charges = ledger.clean(raw)
    plate_lookup = _canonical_plates(all_charges)
    charges = join_lookup(
        cleaned,
        plate_lookup,
        ["license_plate"],
        "left",
        spread_by=["row_seq"],
        counted=all_charges,
    )

    label = col("month_label")
    repairs = {
        "month_label": when(
            months.month_start(label).isNull(), months.month_label(col("month_date"))
        ),
        "license_plate": col("main_plate"),
        **{name: col(f"recovered_{name}") for name in _MONEY_COLUMNS},
    }
    repaired_cols = {name: coalesce(repair, name) for name, repair in repairs.items()}
    changes = array_compact(
        array(*(_change_record(name, value) for name, value in repaired_cols.items()))
    )
    return charges.withColumns(repaired_cols | {"changes": changes}).select(
        "row_seq",
        *ledger.CHARGE_COLUMNS,
        size("changes").alias("changed_cells"),
        "dropped_copies",
        "changes",
    )


def change_log(repaired: DataFrame) -> DataFrame:
    """Return one row per changed cell: ``row_seq``, ``column_name``, and ``old_value`` and ``new_value`` as strings."""
    return repaired.select("row_seq", inline("changes"))


def dropped_duplicates(raw: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return the raw charges that were dropped as duplicates of an earlier row."""
    dropped_keys, _ = prepare_join_side(
        raw.select("row_seq").join(repaired, "row_seq", "left_anti")
    )
    return raw.join(dropped_keys, "row_seq", "left_semi")


def _recover_money(cell: Column) -> Column:
    return when(cells.money(cell).isNull(), cells.local_money(cell))


def _canonical_plates(cleaned: DataFrame) -> DataFrame:
    """Map each less frequent plate spelling to its ``main_plate``."""
    variants = spelling_variants(cleaned)
    main_plate = F.max(when(col("is_main"), col("license_plate"))).over(
        Window.partitionBy("canonical_plate")
    )
    return (
        variants.withColumn("main_plate", main_plate)
        .filter("NOT is_main")
        .select("license_plate", "main_plate")
    )


def _change_record(name: str, value: Column) -> Column:
    old = col(name).cast("string").alias("old_value")
    new = value.cast("string").alias("new_value")
    return when(
        ~value.eqNullSafe(col(name)), struct(lit(name).alias("column_name"), old, new)
    )
