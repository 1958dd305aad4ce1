"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from haulshare.session import (
    get_broadcast_threshold,
    checkpoint,
    get_shuffle_partitions,
)

_FIELD_BYTES = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of the join keys."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def prepare_join_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame prepared for a join, and whether it fits the session's broadcast threshold.

    Spark overestimates aggregates of large inputs, and only learns their real size after shuffling the other side too.
    So if the estimate exceeds the threshold, the DataFrame is materialised, measured, and marked for broadcast if it
    does fit.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if _estimated_bytes(df) <= threshold:
        return df, True
    df = checkpoint(df)
    can_broadcast = threshold >= 0 and _measured_bytes(df) <= threshold
    return broadcast(df) if can_broadcast else df, can_broadcast


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    row_count: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key, using null-safe equality.

    A lookup that is small enough is broadcast, so ``rows`` is not shuffled at all. A larger one uses ``salted_join``.
    """
    lookup, can_broadcast = prepare_join_side(lookup)
    if can_broadcast:
        return null_safe_join(rows, lookup, keys, how)
    return salted_join(
        rows,
        lookup,
        keys,
        how,
        spread_by=spread_by,
        row_count=row_count,
        counted=counted,
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    row_count: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys across several tasks, replicating only those keys' ``lookup`` rows.

    Args:
        spread_by: columns of ``rows`` that distinguish rows with the same key. The salt is their hash, so it is
            deterministic across task retries.
        row_count: a column of ``lookup`` with the number of ``rows`` per key, to avoid recounting them.
        counted: a cheaper DataFrame to count instead of ``rows``, with roughly the same key distribution.
    """
    if row_count is None:
        counts = checkpoint(
            (rows if counted is None else counted)
            .groupBy(*keys)
            .agg(count("*").alias("_rows"))
        )
    else:
        counts = lookup.select(*keys, col(row_count).alias("_rows"))
    hot_keys = broadcast(_find_hot_keys(counts, keys))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than the average shuffle partition, and the number of salts for each.

    There are always fewer hot keys than shuffle partitions, regardless of data size.
    """
    total_rows = counts.agg(F.sum("_rows")).first()[0] or 1
    rows_per_task = total_rows / get_shuffle_partitions(counts.sparkSession)
    return checkpoint(
        counts.select(*keys, ceil(col("_rows") / rows_per_task).alias("_salts")).filter(
            "_salts > 1"
        )
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark uses to decide whether to auto-broadcast."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measured_bytes(df: DataFrame) -> int:
    def estimate_field_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, StringType | ArrayType | StructType):
            return (
                coalesce(octet_length(df[field.name].cast("string")), lit(0))
                + _FIELD_BYTES
            )
        return lit(_FIELD_BYTES)

    return df.agg(F.sum(sum(map(estimate_field_bytes, df.schema)))).first()[0] or 0
