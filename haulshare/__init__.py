"""Cost-sharing analytics for truck fleets, on PySpark.

A fleet's members share their losses each month. This package loads the resulting charge ledger, repairs it from the
vehicle registry, aggregates it to one row per month and vehicle, and models the impact of value-based tariffs.
"""

__version__ = "0.1.0"
