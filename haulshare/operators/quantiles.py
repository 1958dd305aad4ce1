"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module builds a histogram
first, then computes cumulative counts in value order across tasks.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from haulshare.operators.ordering import with_running_totals


def histogram(
    df: DataFrame, value: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``rows`` for each group and distinct non-null ``value``."""
    values = df.select(
        *group_cols, (col(value) if isinstance(value, str) else value).alias("value")
    )
    return (
        values.groupBy(*group_cols, "value")
        .agg(count("value").alias("rows"))
        .filter("rows > 0")
    )


def with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_before``, the count of the group's rows with a lower value, and its ``rows_total`` to a histogram."""
    return with_running_totals(counts, ["rows"], ["value"], group_cols)


def quantile(probability: Decimal) -> Column:
    """Build an aggregate expression that computes one quantile from a histogram with cumulative counts.

    For n sorted values indexed from 0, the quantile lies at position p × (n − 1), linearly interpolated between the
    adjacent values. Decimal values are not rounded.
    """
    value = col("value")
    rows_before = col("rows_before")
    position = (col("rows_total") - 1) * probability
    lower = F.max(when(rows_before <= position, value))
    upper = F.max(when(rows_before < position + 1, value))
    return lower + (upper - lower) * ((F.max("rows_total") - 1) * probability % 1)


def exact_quantiles(
    counts: DataFrame,
    probabilities: Mapping[str, Decimal],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per histogram group, with its ``rows`` count and one quantile column per named probability."""
    quantile_cols = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return (
        with_cumulative_counts(counts, group_cols)
        .groupBy(*group_cols)
        .agg(F.max("rows_total").alias("rows"), *quantile_cols)
    )
