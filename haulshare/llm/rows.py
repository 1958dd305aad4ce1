"""DataFrame helpers shared by the corpus operators. They support arbitrary input ids and column names."""

import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from haulshare.operators.joins import prepare_join_side
from haulshare.session import (
    checkpoint,
    default_settings,
    new_work_folder,
    get_shuffle_partitions,
    stage,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# ``monotonically_increasing_id`` stores the row offset in the low bits and the partition id in the high bits.
_ROW_BITS = 33


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    tmp_col = unique_column_name(df, "result")
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark delete upstream shuffle files that retries no longer need."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` like ``settle``, but bucketed so that joins on ``key`` do not reshuffle it.

    Bucketing requires a catalog table, which is dropped immediately. The files remain and the returned DataFrame
    retains the bucket spec.
    """
    spark = df.sparkSession
    n_buckets = get_shuffle_partitions(df.sparkSession)
    folder = new_work_folder(spark, "buckets")
    table_name = f"haulshare_{uuid.uuid4().hex}"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=folder
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def in_sample(value: Column, sample_size: int | Column, total: int | Column) -> Column:
    """Return a filter for about ``sample_size`` of ``total`` values. It is hash-based, so retries are deterministic."""
    return (
        pmod(xxhash64(value, lit("sample")), greatest(lit(total), lit(1))) < sample_size
    )


class KeyedRows:
    """Rows with a unique bigint key for joining separately computed results back to the input.

    Unique integer ids are used directly. If ids are null, duplicated or non-integer, rows get zero-based surrogate keys
    ordered by id (nulls last) and then by content hash. In both cases, keys are independent of partitioning.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str) -> None:
        self.key = unique_column_name(docs, "key")
        self.keys_are_ids = _is_unique_integer(docs.select(column(id_col).alias("id")))
        if self.keys_are_ids:
            self.rows = docs.withColumn(self.key, column(id_col).cast("bigint"))
        else:
            metadata = struct(
                *(column(name) for name in docs.columns if name != text_col)
            ).cast("string")
            sort_cols = (
                column(id_col).asc_nulls_last(),
                xxhash64(text_or_empty(text_col)),
                xxhash64(metadata),
            )
            self.rows = _with_row_index(docs, self.key, *sort_cols)

    def select(self, *columns: Column) -> DataFrame:
        """Select the join key, aliased as ``key``, and the given columns."""
        return self.rows.select(col(self.key).alias("key"), *columns)

    def with_column(self, name: str, values_df: DataFrame) -> DataFrame:
        """Add a column to the original rows by left-joining (key, value) pairs. Unmatched rows get null."""
        values_df, _ = prepare_join_side(values_df)
        return (
            self.rows.drop(name)
            .join(values_df.toDF(self.key, name), self.key, "left")
            .drop(self.key)
        )

    def without(self, keys_df: DataFrame) -> DataFrame:
        """Return the original rows, excluding the given keys with an anti join."""
        keys_df, _ = prepare_join_side(keys_df)
        return self.rows.join(keys_df.toDF(self.key), self.key, "left_anti").drop(
            self.key
        )


def _with_row_index(docs: DataFrame, index_col: str, *sort_cols: Column) -> DataFrame:
    """Add a zero-based row index. This shuffles once, checkpoints, and collects one row count per partition."""
    # Break ties by input partition to avoid skew; otherwise a single task would sort all duplicates of a row.
    sorted_df = docs.orderBy(*sort_cols, spark_partition_id())
    checkpointed_df = checkpoint(
        sorted_df.withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    row_counts = dict(checkpointed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return checkpointed_df.withColumn(
        index_col, offset_array[partition_id] + col(index_col) % (1 << _ROW_BITS)
    )


def _is_unique_integer(ids_df: DataFrame) -> bool:
    if not isinstance(ids_df.schema["id"].dataType, IntegralType):
        return False
    return ids_df.agg(count("*") == count_distinct("id")).first()[0]
