"""Approximate aggregations using mergeable sketches: one pass, fixed memory per group, and no shuffle of input rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from haulshare.functions.months import ALL_MONTHS, label_year
from haulshare.operators.outliers import MIN_GROUP_ROWS, IQR_MULTIPLIER
from haulshare.session import get_shuffle_partitions

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Tracking this many items per possible heavy hitter limits the count error to 20% of the frequency threshold.
_TRACKED_PER_HEAVY_PLATE = 15
# Maximum number of items that Spark's frequent-items sketch can track.
_MAX_SKETCH_SIZE = 1_000_000


def build_plate_sketches(ledger: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the plates charged per month and brand, skipping months with no year."""
    # Hash the plates first because the sketch would ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("license_plate"), _HLL_LOG_REGISTERS)
    return (
        ledger.withColumn("label_year", label_year(col("month_label")))
        .dropna(subset="label_year")
        .groupBy("label_year", "month_label", "equipment_brand")
        .agg(count("*").alias("charges"), sketch.alias("plate_sketch"))
    )


def estimate_distinct_plates(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Sum charges and estimate distinct plates for any subset and grouping of the ``build_plate_sketches`` output."""
    estimate = hll_sketch_estimate(hll_union_agg("plate_sketch"))
    return sketches.groupBy(*group_cols).agg(
        F.sum("charges").alias("charges"), estimate.alias("plates_estimate")
    )


def estimate_plates_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plates per brand for each month, each year and all months combined."""
    periods = explode(array("month_label", "label_year", lit(ALL_MONTHS)))
    return estimate_distinct_plates(
        sketches.withColumn("period", periods), "period", "equipment_brand"
    )


def estimate_outlier_fences(ledger: DataFrame) -> DataFrame:
    """Estimate quartiles and IQR outlier fences of the successfully parsed amounts, per month and equipment type."""
    quartiles = percentile_approx(
        col("transaction_amount").cast("double"), [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
    )
    q1, q3 = col("q1"), col("q3")
    return (
        ledger.filter("amount_read AND month_label IS NOT NULL")
        .groupBy("month_label", "equipment_type")
        .agg(
            count("*").alias("charges"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
        )
        .filter(col("charges") >= MIN_GROUP_ROWS)
        .withColumns(
            {
                "lower_fence": q1 - (q3 - q1) * IQR_MULTIPLIER,
                "upper_fence": q3 + (q3 - q1) * IQR_MULTIPLIER,
            }
        )
    )


def estimate_quantile_edges(priced: DataFrame, num_tiers: int = 10) -> DataFrame:
    """Per year, the estimated values that split the valued asset-months into ``tiers`` groups of equal size."""
    value = col("equipment_value")
    edges = percentile_approx(
        value.cast("double"),
        [i / num_tiers for i in range(1, num_tiers)],
        _QUANTILE_ACCURACY,
    )
    return (
        priced.filter(value > 0)
        .groupBy("label_year")
        .agg(count("*").alias("asset_months"), edges.alias("edges"))
        .select(
            "label_year",
            "asset_months",
            posexplode("edges").alias("index", "edge_value"),
        )
        .select(
            "label_year",
            (col("index") + 1).alias("edge_no"),
            "asset_months",
            "edge_value",
        )
    )


def find_frequent_plates(ledger: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the plates whose estimated share of all charges is at least ``min_share``.

    Per-task frequent-items sketches are merged in a two-level tree aggregation, so no task has to read them all. Sketch
    size is derived from ``min_share``. If it exceeds Spark's limit, this falls back to exact counts.
    """
    sketch_size = math.ceil(_TRACKED_PER_HEAVY_PLATE / min_share)
    if sketch_size > _MAX_SKETCH_SIZE:
        counts = ledger.groupBy("license_plate").agg(
            count("*").alias("charges_estimate")
        )
        total = ledger.count()
        frequent_plates = counts.filter(col("charges_estimate") >= total * min_share)
        return frequent_plates.withColumn("ledger_rows", lit(total).cast("long"))

    max_items_tracked = lit(sketch_size)
    sketch = call_function(
        "approx_top_k_accumulate", col("license_plate"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = lit(math.ceil(2 / min_share))
    return (
        ledger.withColumn(
            "lane", spark_partition_id() % get_shuffle_partitions(ledger.sparkSession)
        )
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit("all lanes"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("ledger_rows"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "ledger_rows",
        )
        .toDF("license_plate", "charges_estimate", "ledger_rows")
        .filter(col("charges_estimate") >= col("ledger_rows") * min_share)
    )
