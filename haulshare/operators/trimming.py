"""Iterative IQR outlier removal, repeated until no outliers remain.

Equal amounts are always kept or removed together, so trimming operates on a histogram and retains one contiguous range
of its sorted amounts. Low-cardinality groups are each trimmed to convergence in a single task. Larger groups are
trimmed across tasks, with one pass per round.
"""

import math
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from haulshare.functions.figures import ratio
from haulshare.operators import quantiles
from haulshare.operators.joins import join_lookup
from haulshare.operators.outliers import (
    MIN_GROUP_ROWS,
    QUARTILES,
    IQR_MULTIPLIER,
    fence_columns,
    is_outside_fences,
)
from haulshare.session import (
    checkpoint,
    get_rows_per_task,
    register_module_by_value,
    stage,
)

register_module_by_value(__name__)


def trim_outliers(df: DataFrame, amount_col: str, group_col: str) -> DataFrame:
    """Trim outliers and return each group's removal ``rounds``, kept and removed counts, and retained range and mean.

    Trimming stops when no amount is outside the fences or fewer than four amounts remain.
    """
    histogram = checkpoint(
        quantiles.histogram(
            df.select(col(group_col).alias("key"), amount_col), amount_col, ["key"]
        )
    )
    group_sizes = checkpoint(
        histogram.groupBy("key").agg(
            count("*").alias("amounts"), F.sum("rows").alias("all_rows")
        )
    )
    with_sizes = join_lookup(
        histogram, group_sizes, ["key"], spread_by=["value"], row_count="amounts"
    ).withColumn("rounds", lit(0))

    is_small_group = col("amounts") <= get_rows_per_task(df.sparkSession)
    inliers = (
        with_sizes.filter(is_small_group)
        .groupBy("key")
        .applyInArrow(_trim_local, with_sizes.schema)
    )
    if not group_sizes.filter(~is_small_group).isEmpty():
        inliers = inliers.unionByName(
            _trim_distributed(with_sizes.filter(~is_small_group))
        )

    row_count = F.sum("rows")
    return inliers.groupBy(col("key").alias(group_col)).agg(
        F.max("rounds").alias("rounds"),
        row_count.alias("kept"),
        (F.max("all_rows") - row_count).alias("removed"),
        F.min("value").alias("lowest_kept"),
        F.max("value").alias("highest_kept"),
        ratio(F.sum(col("value") * col("rows")), row_count).alias("mean_kept"),
    )


def _trim_distributed(histogram: DataFrame) -> DataFrame:
    """Return the trimmed histogram. It is ranked only once, and each pass narrows every group's retained range."""
    value = col("value")
    ranked = stage(quantiles.with_cumulative_counts(histogram.drop("rounds"), ["key"]))
    needs_trimming = (col("remaining") >= MIN_GROUP_ROWS) & (
        is_outside_fences(col("lowest")) | is_outside_fences(col("highest"))
    )

    def filter_to_ranges(ranges: DataFrame) -> DataFrame:
        joined = join_lookup(ranked, ranges, ["key"], spread_by=["value"])
        return joined.filter(value.between(col("lowest"), col("highest")))

    def compute_ranges(df: DataFrame, rounds: Column) -> DataFrame:
        return stage(
            df.groupBy("key", rounds.alias("rounds")).agg(
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
                F.min("rows_before").alias("removed_below"),
                F.sum("rows").alias("remaining"),
            )
        )

    ranks_in_range = {
        "rows_before": col("rows_before") - col("removed_below"),
        "rows_total": col("remaining"),
    }
    quartiles = [
        quantiles.quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    active_ranges = compute_ranges(ranked, lit(0))
    converged_ranges = []
    while not active_ranges.isEmpty():
        by_range = (
            filter_to_ranges(active_ranges)
            .withColumns(ranks_in_range)
            .groupBy(*active_ranges.columns)
        )
        with_fences = stage(by_range.agg(*quartiles).withColumns(fence_columns()))
        converged_ranges.append(with_fences.filter(~needs_trimming))
        active_ranges = compute_ranges(
            filter_to_ranges(with_fences.filter(needs_trimming)).filter(
                ~is_outside_fences(value)
            ),
            col("rounds") + 1,
        )
    return filter_to_ranges(reduce(DataFrame.unionByName, converged_ranges)).select(
        *histogram.columns
    )


def _trim_local(histogram: pa.Table) -> pa.Table:
    """Trim one group's histogram in memory and return the remaining rows."""
    histogram = histogram.sort_by("value")
    values = np.array(histogram["value"].to_pylist(), dtype=object)
    cum_counts = np.concatenate([[0], np.cumsum(histogram["rows"].to_numpy())])

    def interpolate(position: Decimal) -> Decimal:
        below, above = values[
            np.searchsorted(
                cum_counts, [math.floor(position), math.ceil(position)], "right"
            )
            - 1
        ]
        return below + (above - below) * (position % 1)

    start, stop, rounds = 0, len(values), 0
    while (row_count := int(cum_counts[stop] - cum_counts[start])) >= MIN_GROUP_ROWS:
        q1, q3 = (
            interpolate(int(cum_counts[start]) + probability * (row_count - 1))
            for probability in QUARTILES.values()
        )
        margin = IQR_MULTIPLIER * (q3 - q1)
        lower, upper = (
            fence.quantize(Decimal("0.000001"), ROUND_HALF_UP)
            for fence in (q1 - margin, q3 + margin)
        )
        new_range = max(start, np.searchsorted(values, lower, "left")), min(
            stop, np.searchsorted(values, upper, "right")
        )
        if new_range == (start, stop):
            break
        (start, stop), rounds = new_range, rounds + 1

    inliers = histogram.slice(start, stop - start).drop_columns("rounds")
    return inliers.append_column(
        "rounds", pa.repeat(pa.scalar(rounds, pa.int32()), len(inliers))
    )
