"""Dictionary encoding that reduces shuffle size by replacing frequent values with integer codes.

Parquet stores a repeated string once, but a shuffle serializes it in every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from haulshare.session import checkpoint

# Together these cap the broadcast size, regardless of cardinality or value length.
_MAX_ENTRIES = 50_000
_MAX_ENTRY_LENGTH = 200


class Codebook:
    """Dictionary encoder for the most frequent value combinations of the given column groups in ``sample_df``.

    Other combinations are left unencoded, so the sample affects only the space saved, not correctness.
    """

    def __init__(self, sample_df: DataFrame, groups: Sequence[Sequence[str]]):
        self._groups = {
            f"_group_{index}": columns for index, columns in enumerate(groups)
        }
        counts = (
            self._gathered(sample_df)
            .groupingSets([[name] for name in self._groups], *self._groups)
            .count()
        )
        length = octet_length(
            coalesce(*(col(name).cast("string") for name in self._groups))
        )
        most_frequent = (
            counts.filter(length <= _MAX_ENTRY_LENGTH)
            .orderBy(desc("count"))
            .limit(_MAX_ENTRIES)
        )
        self._entries = checkpoint(
            most_frequent.withColumn("_code", monotonically_increasing_id())
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each column group with two columns: its code, and its raw values if it has no code."""
        df = self._gathered(df)
        for name in self._groups:
            code_col = f"{name}_code"
            joined = df.join(self._lookup(name, name, code_col), name, "left")
            df = joined.withColumn(name, when(isnull(code_col), col(name)))
        # Keep the mostly null columns adjacent so that they compress well.
        return df.select(
            *self._groups, *(name for name in df.columns if name not in self._groups)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original columns of an encoded DataFrame. Preserves partitioning but not column order."""
        for name, columns in self._groups.items():
            code_col, values = f"{name}_code", coalesce("_uncoded", name)
            joined = df.withColumnRenamed(name, "_uncoded").join(
                self._lookup(name, code_col, name), code_col, "left"
            )
            df = joined.withColumns(
                {column: values[column] for column in columns}
            ).drop(name, code_col, "_uncoded")
        return df

    def _gathered(self, df: DataFrame) -> DataFrame:
        packed = df.withColumns(
            {name: struct(*columns) for name, columns in self._groups.items()}
        )
        return packed.drop(
            *(column for columns in self._groups.values() for column in columns)
        )

    def _lookup(self, group_name: str, key_col: str, value_col: str) -> DataFrame:
        """Build a broadcast lookup. Grouping proves the key is unique, so Spark can prune joins for unused groups."""
        entries = self._entries.filter(isnotnull(group_name)).withColumnRenamed(
            "_code", f"{group_name}_code"
        )
        return broadcast(
            entries.groupBy(key_col).agg(F.min(value_col).alias(value_col))
        )
