"""Ratios, percentages and display formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    format_string,
    lit,
    rint,
    try_divide,
)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return coalesce(value, lit(0))


def ratio(part: Column, total: Column) -> Column:
    """Return ``part / total`` as a double, or null if the total is 0."""
    return try_divide(part.cast("double"), total.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or null if the total is 0."""
    return ratio(part, total) * 100


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the percentage to one decimal place, rounding half to even: 1 of 16 is 6.2 and 3 of 16 is 18.8."""
    return rint(percent(part, total) * 10) / 10


def label_sort_key(label: Column, labels: Sequence[str]) -> Column:
    """Return a sort key that follows the order of ``labels``."""
    return array_position(lit(list(labels)), label)


def money_label(amount: Column) -> Column:
    """Format a decimal amount as ``R$ 1234.50``, rounding half away from zero."""
    return concat(lit("R$ "), F.round(amount, 2).cast("string"))


def count_label(vehicle_count: Column) -> Column:
    """Format a vehicle count as ``40 veíc.``."""
    return format_string("%d veíc.", vehicle_count)


def percent_label(percentage: Column) -> Column:
    """Format a percentage as ``12.5%``."""
    return format_string("%.1f%%", percentage)
