"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulshare.plans import (
    charges,
    estimates,
    files,
    pricing,
    quality,
    reports,
    vehicles,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by function name."""
    return {
        name: plan
        for module in (files, charges, vehicles, reports, pricing, quality, estimates)
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__
    }
