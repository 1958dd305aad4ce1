"""Outlier fences from stored quantile sketches, which update incrementally without rescanning earlier charges.

A KLL sketch retains a bounded number of a group's amounts, and sketches merge in any order without losing accuracy
(Karnin, Lang and Liberty, "Optimal Quantile Approximation in Streams", FOCS, 2016). Sketches are built map-side before
the shuffle, so a skewed group with a third of all charges costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from haulshare.functions.months import month_index
from haulshare.operators.calendar import in_calendar_months
from haulshare.operators.outliers import (
    CHARGE_GROUP,
    MIN_GROUP_ROWS,
    QUARTILES,
    IQR_MULTIPLIER,
)

SKETCH_KEY = (*CHARGE_GROUP, "month_start")
# At this size, 99% of quantiles have a rank error within 0.14%, and a sketch takes at most about 50 KB.
_SKETCH_SIZE = 2_000


def summarise(ledger: DataFrame) -> DataFrame:
    """Return the number of ``charges`` and a ``sketch`` of their amounts per fund, entry type and calendar month.

    Excludes charges with a non-numeric amount or a label that is not a valid calendar month.
    """
    sketch = kll_sketch_agg_double(
        col("transaction_amount").cast("double"), _SKETCH_SIZE
    )
    by_month = in_calendar_months(ledger.filter("amount_read")).groupBy(*SKETCH_KEY)
    return by_month.agg(count("*").alias("charges"), sketch.alias("sketch"))


def merge_sketches(
    sketches: DataFrame, group_cols: Sequence[str] = SKETCH_KEY
) -> DataFrame:
    """Merge sketches and charge counts into one row per group."""
    merged = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    return sketches.groupBy(*group_cols).agg(
        F.sum("charges").alias("charges"), merged.alias("sketch")
    )


def fences(sketches: DataFrame, group_cols: Sequence[str] = CHARGE_GROUP) -> DataFrame:
    """Estimate quartiles and IQR fences from any set of sketches, for groups of at least ``MIN_GROUP_ROWS`` charges."""
    quartiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(float(rank)))
        for name, rank in QUARTILES.items()
    }
    q1, q3 = col("q1"), col("q3")
    return (
        merge_sketches(sketches, group_cols)
        .filter(col("charges") >= MIN_GROUP_ROWS)
        .withColumns(quartiles)
        .withColumns(
            {
                "lower_fence": q1 - (q3 - q1) * IQR_MULTIPLIER,
                "upper_fence": q3 + (q3 - q1) * IQR_MULTIPLIER,
            }
        )
        .drop("sketch")
    )


def rolling_fences(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Compute ``fences`` over the trailing ``months`` calendar months, for each month in which a group has charges."""
    month = col("month_start")
    forward_window = (
        Window.partitionBy(*CHARGE_GROUP)
        .orderBy(month_index(month))
        .rangeBetween(0, months - 1)
    )
    windowed = sketches.withColumn(
        "window_ends", collect_list(month).over(forward_window)
    )
    return fences(
        windowed.withColumn("month_start", explode("window_ends")), SKETCH_KEY
    )
