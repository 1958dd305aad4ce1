"""Revenue impact of a tariff.

Distinct plates are counted by grouping on the plate first. Asset-months are already partitioned by plate, so that step
needs no shuffle, and each task emits only a few partial aggregates.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    forall,
    getbit,
    isnull,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
)

from haulshare.functions.figures import money_label, coalesce_zero, percent, ratio
from haulshare.functions.months import month_index
from haulshare.operators import filters
from haulshare.operators.calendar import in_calendar_months
from haulshare.operators.view_index import ViewIndex

SUBTOTAL_DIMENSIONS = ("label_year", "fund", "equipment_type", "tier")


def headline(
    priced: DataFrame, keep: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """The main figures over the priced asset-months that pass ``keep``, by default the default filters.

    There is one row, or one for each combination of the columns ``by``.
    """
    keep = filters.build_predicate() if keep is None else keep
    measures = _total_contributions()
    return (
        priced.withColumn("kept", keep)
        .groupBy("license_plate", *by)
        .agg(
            *(
                F.sum(when(col("kept"), measure)).alias(name)
                for name, measure in measures.items()
            )
        )
        .groupBy(*by)
        .agg(
            count("asset_months").alias("plates"),
            count("*").alias("base_plates"),
            *_sums(measures)
        )
        .select(*by, *headline_columns())
    )


def view_headlines(priced: DataFrame, index: ViewIndex) -> DataFrame:
    """The headline figures and a ``status`` for every saved view, in one pass over the priced asset-months."""
    measures = _total_contributions()
    # Also assign every row to a null view ID, whose group gives the unfiltered plate count.
    memberships = explode(array_append("view_ids", lit(None).cast("long")))
    by_plate = (
        index.with_view_ids(priced)
        .withColumn("view_id", memberships)
        .groupBy("license_plate", "view_id")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    by_view = by_plate.groupBy("view_id").agg(
        count("*").alias("plates"), *_sums(measures)
    )
    totals = by_view.join(index.views, "view_id", "full")
    status = (
        when(col("is_rejected"), "rejected")
        .when(isnull("plates"), "empty")
        .otherwise("ok")
    )
    return (
        totals.withColumn("base_plates", F.max("plates").over(Window.partitionBy()))
        .dropna(subset="view_name")
        .select("view_name", status.alias("status"), *headline_columns())
    )


def subtotals(
    priced: DataFrame, dimensions: Sequence[str] = SUBTOTAL_DIMENSIONS
) -> DataFrame:
    """Compute the revenue impact for every subset of ``dimensions``. ``total_mask`` has a bit set for each one omitted.

    Rows are pre-aggregated into a few cube cells per plate. Only a plate's first cell in a subtotal adds to the
    distinct plate count, so each task holds one row per subtotal rather than one per plate and grouping set.
    """
    measure_names = (
        "asset_months",
        "current_total",
        "simulated_total",
        "cheaper",
        "dearer",
    )
    measures = {
        name: measure
        for name, measure in _total_contributions().items()
        if name in measure_names
    }
    masked_dimensions = {
        name: when(getbit("total_mask", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    preceding_window = (
        Window.partitionBy("license_plate")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mask = col("total_mask")

    def build_diff_mask(other_cell: Column) -> Column:
        diff_flags = (
            ~other_cell[name].eqNullSafe(col(name)) for name in reversed(dimensions)
        )
        return sum(
            (shiftleft(flag.cast("int"), bit) for bit, flag in enumerate(diff_flags)),
            lit(0),
        )

    return (
        priced.groupBy("license_plate", *dimensions)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn("cell", struct(*dimensions))
        .withColumn("earlier", collect_list("cell").over(preceding_window))
        .withColumn(
            "differences", array_distinct(transform("earlier", build_diff_mask))
        )
        .withColumn(
            "total_mask", explode(sequence(lit(0), lit(2 ** len(dimensions) - 1)))
        )
        .withColumn(
            "is_first", forall("differences", lambda bits: bits.bitwiseOR(mask) != mask)
        )
        .withColumns(masked_dimensions)
        .groupBy("total_mask", *dimensions)
        .agg(
            *_sums(measure_names[:1]),
            count_if("is_first").alias("plates"),
            *_sums(measure_names[1:])
        )
    )


def monthly_trend(priced: DataFrame) -> DataFrame:
    """Compute revenue by fund and calendar month, with cumulative difference, 12-month trailing mean and YoY change."""
    current = col("current_total")
    month_window = Window.partitionBy("fund").orderBy(month_index(col("month_start")))
    prior_year_total = F.max(current).over(month_window.rangeBetween(-12, -12))
    trailing_window = month_window.rangeBetween(-11, 0)
    return (
        in_calendar_months(filters.in_reported_funds(priced))
        .groupBy("fund", "month_start")
        .agg(
            F.sum("current_payment").alias("current_total"),
            F.sum("simulated_payment").alias("simulated_total"),
        )
        .withColumns(
            {
                "running_difference": F.sum(col("simulated_total") - current).over(
                    month_window
                ),
                "trailing_mean": ratio(
                    F.sum(current).over(trailing_window),
                    count("*").over(trailing_window),
                ),
                "yearly_change_pct": percent(
                    current - prior_year_total, prior_year_total
                ),
            }
        )
    )


def detail_table(priced: DataFrame) -> DataFrame:
    """Return the priced asset-months for display, with amounts formatted as R$ strings."""
    amount_cols = (
        "equipment_value",
        "current_payment",
        "simulated_payment",
        "difference",
    )
    return priced.withColumns(
        {name: money_label(col(name)) for name in amount_cols}
    ).select(
        "month_label",
        "license_plate",
        "equipment_type",
        "equipment_brand",
        "equipment_model",
        "equipment_value",
        "current_payment",
        "tier",
        "simulated_payment",
        "difference",
    )


def _total_contributions() -> dict[str, Column]:
    """Return the expressions for one priced asset-month's contribution to each total."""
    value = col("equipment_value")
    difference = col("difference")
    return {
        "asset_months": lit(1),
        "valued": (value > 0).cast("int"),
        "value_total": when(value > 0, value),
        "current_total": col("current_payment"),
        "simulated_total": col("simulated_payment"),
        "cheaper": (difference < 0).cast("int"),
        "dearer": (difference > 0).cast("int"),
        "unvalued": (value <= 0).cast("int"),
    }


def _sums(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def headline_columns() -> list[Column]:
    """Build the headline metric columns from aggregated sums and counts, which are null when there is no data."""
    current = col("current_total")
    difference = col("simulated_total") - current
    metrics = {
        "asset_months": "asset_months",
        "plates": "plates",
        "base_plates": "base_plates",
        "mean_value": ratio(col("value_total"), col("valued")),
        "current_total": current,
        "simulated_total": "simulated_total",
        "difference_total": difference,
        "change_pct": percent(difference, current),
        "cheaper": "cheaper",
        "dearer": "dearer",
        "unvalued": "unvalued",
    }
    return [coalesce_zero(metric).alias(name) for name, metric in metrics.items()]
