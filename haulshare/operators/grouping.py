"""High-cardinality aggregation, with a task size that does not grow with the input.

Spark runs a partial aggregation before the shuffle. When most groups have a single row, this holds an entire file split
in memory without reducing the data. So only hot keys are pre-aggregated, and the remaining rows are shuffled as is.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

Combine = Callable[[DataFrame], DataFrame]

# A key is hot once it reaches this fraction of one task's rows.
_HOT_KEY_SHARE = 0.25
# The minimum support that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4


def combine_in_partitions(
    df: DataFrame, keys: Sequence[str], combine: Combine, num_tasks: int | None
) -> DataFrame:
    """Return ``combine(df)``, partitioned by ``keys`` into ``num_tasks`` partitions. If None, Spark decides.

    ``combine`` must group by at least the ``keys``, preserve the columns, and accept its own output as input.
    """
    if num_tasks is None:
        return combine(df)
    return combine(
        combine_hot_keys(df, keys, combine, num_tasks).repartition(num_tasks, *keys)
    )


def combine_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    combine: Combine,
    num_tasks: int,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Pre-aggregate keys that would skew one of ``num_tasks`` tasks, and pass other rows through. Runs a Spark job.

    ``counted`` is an optional cheaper DataFrame to scan for hot keys, with roughly the same key distribution as ``df``.
    """
    key_hash = xxhash64(*keys)
    support = max(_HOT_KEY_SHARE / num_tasks, _MIN_SUPPORT)
    hashed_keys = (df if counted is None else counted).select(key_hash.alias("key"))
    is_hot_key = key_hash.isin(hashed_keys.freqItems(["key"], support).first()[0])
    return df.filter(~is_hot_key).unionByName(combine(df.filter(is_hot_key)))
