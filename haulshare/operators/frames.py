"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has exact size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes an ordinary filter below the projections it depends on by inlining their expressions, so they would be
    evaluated twice. Exploding a single-element or null array keeps the same rows and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def unpivot_columns(columns: Iterable[tuple[str, Column]]) -> Column:
    """Return a generator column that unpivots each row into one ``(name, value)`` row per given column."""
    return inline(
        array(
            *(
                struct(lit(name).alias("name"), value.alias("value"))
                for name, value in columns
            )
        )
    )


def as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use as a final step, for tools that expect floating point."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: df[name].cast("double") for name in decimal_cols})
