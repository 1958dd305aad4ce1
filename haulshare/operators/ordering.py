"""Row numbers and running totals over groups of any size.

A plain window processes each group in a single task, so it is used only when the row count is small enough. Larger
inputs are range-partitioned by the sort order; each partition is summed independently, and only one subtotal per
partition and group passes through a window over the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from haulshare.operators.joins import null_safe_join, prepare_join_side
from haulshare.session import checkpoint, get_rows_per_task, get_shuffle_partitions

# Keys that differ only in this many low-order bits share a bucket when part numbers are assigned.
_KEY_BUCKET_BITS = 12


def with_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_before``, the sum over the group's preceding rows, and ``<measure>_total``, the group's sum.

    ``order_by`` must have no ties within a group, and measures must not be null.
    """
    df = checkpoint(df)
    if _fits_one_task(df):
        return df.withColumns(
            _sums_before(measures, order_by, group_cols) | _totals(measures, group_cols)
        )

    partitioned = checkpoint(_range_partition(df, [*group_cols, *order_by]))
    partition_keys = ["_slice", *group_cols]
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumns(
            _sums_before(measures, ["_slice"], group_cols)
            | _totals(measures, group_cols)
        )
        .drop(*measures)
    )
    global_sums = {
        name: col(name) + local_sum
        for name, local_sum in _sums_before(measures, order_by, partition_keys).items()
    }
    return (
        _join_offsets(partitioned, offsets, partition_keys)
        .withColumns(global_sums)
        .drop("_slice")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    data_type: str = "bigint",
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, which must have no ties."""
    df = checkpoint(df)
    if _fits_one_task(df):
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*order_by))
            .cast(data_type),
        )

    # IDs are consecutive within a sorted partition, so numbering its rows needs no second shuffle.
    sorted_df = _range_partition(df, [*group_cols, *order_by]).sortWithinPartitions(
        *group_cols, *order_by
    )
    partitioned = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_keys = ["_slice", *group_cols]
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .withColumns(_sums_before(["_rows"], ["_slice"], group_cols))
    )
    row_number = col("_rows_before") + col("_id") - col("_first_id") + 1
    return _join_offsets(partitioned, offsets, partition_keys).select(
        *df.columns, row_number.cast(data_type).alias(output_col)
    )


def with_part_number(
    df: DataFrame, output_col: str, key: str, rows_per_part: int
) -> DataFrame:
    """Add a 0-based part number that splits the rows, ordered by a unique integer ``key``, every ``rows_per_part``.

    Rows are counted per bucket of adjacent keys, so only buckets that span a part boundary need to be sorted.
    """

    def get_part_number(position: Column) -> Column:
        return call_function("div", position, lit(rows_per_part)).cast("int")

    bucketed = df.withColumn("_run", shiftright(key, _KEY_BUCKET_BITS))
    rows_before = col("_rows_before")
    counts = bucketed.groupBy("_run").agg(count("*").alias("_rows"))
    joined = _join_offsets(
        bucketed, with_running_totals(counts, ["_rows"], ["_run"]), ["_run"]
    )
    fits_one_part = get_part_number(rows_before) == get_part_number(
        rows_before + col("_rows") - 1
    )
    index_in_bucket = F.row_number().over(Window.partitionBy("_run").orderBy(key)) - 1
    unsplit_rows = joined.filter(fits_one_part).select(
        *df.columns, get_part_number(rows_before).alias(output_col)
    )
    return unsplit_rows.union(
        joined.filter(~fits_one_part).select(
            *df.columns, get_part_number(rows_before + index_in_bucket)
        )
    )


def _fits_one_task(df: DataFrame) -> bool:
    return df.count() <= get_rows_per_task(df.sparkSession)


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df``. Bounds are randomly sampled, so checkpoint the result before reading it twice."""
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return partitioned.withColumn("_slice", spark_partition_id())


def _join_offsets(
    df: DataFrame, offsets: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    offsets, _ = prepare_join_side(offsets)
    return null_safe_join(df, offsets, join_keys)


def _sums_before(
    measures: Sequence[str], order_by: Sequence[Column | str], group_cols: Sequence[str]
) -> dict[str, Column]:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {
        f"{measure}_before": F.sum(measure).over(running_window) - col(measure)
        for measure in measures
    }


def _totals(measures: Sequence[str], group_cols: Sequence[str]) -> dict[str, Column]:
    return {
        f"{measure}_total": F.sum(measure).over(Window.partitionBy(*group_cols))
        for measure in measures
    }
