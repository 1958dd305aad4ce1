"""Exact distinct plate counts for any filter, computed from stored bitmaps merged by bitwise OR.

Plates are hash-partitioned into *lanes* and dense-ranked within each, which needs neither a global sort nor a join. A
*block* is up to 32,768 consecutive ranks in a lane, and a summary has one bitmap per dimension combination and block.
Blocks are disjoint, so they are merged independently and their counts summed; bitmap size is independent of fleet size.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from haulshare.operators.calendar import month_calendar
from haulshare.session import register_module_by_value, stage, estimate_task_count

register_module_by_value(__name__)

DIMENSIONS = ("month_label", "fund", "tier")

_BLOCK_KEYS = ["lane", "block"]
_METRICS = ("asset_months", "plates")


def summarise(
    priced: DataFrame, dimensions: Sequence[str] = DIMENSIONS, lanes: int | None = None
) -> DataFrame:
    """Aggregate the ``asset_months`` count and plate ``bitmap`` per combination of ``dimensions`` and block.

    Only summaries from the same call can be merged. ``lanes`` defaults to an estimate based on the input size.
    """
    lanes = lanes or estimate_task_count(priced) or 1
    plate_rank = (
        dense_rank()
        .over(Window.partitionBy("lane").orderBy("license_plate"))
        .cast("long")
    )
    bitmap = bitmap_construct_agg(bitmap_bit_position("number"))
    return (
        priced.withColumn(
            "lane", pmod(xxhash64("license_plate"), lit(lanes)).cast("int")
        )
        .repartitionById(lanes, "lane")
        .withColumn("number", plate_rank)
        .groupBy(*dimensions, "lane", bitmap_bucket_number("number").alias("block"))
        .agg(count("*").alias("asset_months"), bitmap.alias("bitmap"))
    )


def select(summaries: DataFrame, **filters: Iterable[str | None] | None) -> DataFrame:
    """Filter summaries to the given values of each named dimension. Include None among the values to match nulls."""
    for dimension, values in filters.items():
        if values is not None:
            values = set(values)
            predicate = when(isnull(dimension), None in values).otherwise(
                col(dimension).isin(values - {None})
            )
            summaries = summaries.filter(predicate)
    return summaries


def count_plates(summaries: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``asset_months`` and distinct ``plates`` per group, or in total if no grouping columns are given."""
    return _sum_block_counts(
        _union_bitmaps(summaries, *group_cols).withColumn(
            "plates", bitmap_count("bitmap")
        ),
        *group_cols,
    )


def count_spans(
    summaries: DataFrame, filters: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute ``count_plates`` for every ``first_month`` to ``last_month`` range and every combination of filters.

    Combinations that match no rows get zero counts. Each bitmap is shuffled once per combination rather than once per
    range; a single task computes all ranges for a block.

    Args:
        filters: for each output column, a mapping from its labels to the summary predicates they represent.
    """
    calendar = stage(month_calendar(summaries).select("month_label", "month_position"))
    month_count = calendar.count()
    group_cols = [*filters, "first", "last"]
    filtered = summaries.join(calendar, "month_label")
    combinations = summaries.limit(1).join(calendar, "month_label")
    for column, conditions in filters.items():
        labels = array_compact(
            array(*(when(condition, label) for label, condition in conditions.items()))
        )
        filtered = filtered.withColumn(column, explode(labels))
        combinations = combinations.withColumn(column, explode(lit([*conditions])))
    zero_rows = combinations.withColumns({"asset_months": lit(0), "bitmap": lit(b"")})

    def count_block_ranges(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for range_counts in _sweep_month_ranges(
            pa.Table.from_batches(batches), month_count
        ):
            labels = {
                column: pa.repeat(label, len(range_counts["last"]))
                for column, label in zip(group_cols[:-2], key, strict=False)
            }
            yield pa.record_batch(labels | range_counts)

    schema = ", ".join(
        f"{name} {'string' if name in filters else 'bigint'}"
        for name in [*group_cols, *_METRICS]
    )
    by_month = _union_bitmaps(
        filtered.unionByName(zero_rows), *filters, "month_position"
    )
    range_counts = _sum_block_counts(
        by_month.groupBy(*filters, *_BLOCK_KEYS).applyInArrow(
            count_block_ranges, schema
        ),
        *group_cols,
    )
    for bound in ("first", "last"):
        range_counts = range_counts.join(calendar.toDF(f"{bound}_month", bound), bound)
    return range_counts.select("first_month", "last_month", *filters, *_METRICS)


def _union_bitmaps(summaries: DataFrame, *group_cols: str) -> DataFrame:
    aggregates = F.sum("asset_months").alias("asset_months"), bitmap_or_agg(
        "bitmap"
    ).alias("bitmap")
    return summaries.groupBy(*group_cols, *_BLOCK_KEYS).agg(*aggregates)


def _sum_block_counts(block_counts: DataFrame, *group_cols: str) -> DataFrame:
    return block_counts.groupBy(*group_cols).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _METRICS)
    )


def _sweep_month_ranges(
    block: pa.Table, month_count: int
) -> Iterator[dict[str, np.ndarray]]:
    """For each start month, yield the block's cumulative metrics through every possible end month."""
    block = block.sort_by("month_position")
    positions = block["month_position"].to_numpy()
    asset_months = block["asset_months"].to_numpy()
    bitmaps = np.stack(
        [np.frombuffer(bitmap.as_py(), np.uint64) for bitmap in block["bitmap"]]
    )
    for first_month in range(1, month_count + 1):
        start = np.searchsorted(positions, first_month)
        last_months = np.arange(first_month, month_count + 1)
        plate_counts = np.bitwise_count(np.bitwise_or.accumulate(bitmaps[start:])).sum(
            axis=1, dtype=np.int64
        )
        end_offsets = np.searchsorted(positions[start:], last_months, "right")
        running_totals = {
            "asset_months": np.cumsum(asset_months[start:]),
            "plates": plate_counts,
        }
        metrics = {
            name: np.append(0, totals)[end_offsets]
            for name, totals in running_totals.items()
        }
        yield {
            "first": np.full(len(last_months), first_month),
            "last": last_months,
        } | metrics
