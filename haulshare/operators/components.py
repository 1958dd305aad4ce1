"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows, and in
practice a chain of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from haulshare.operators.joins import join_lookup
from haulshare.session import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the lowest node in its component."""
    src, dst = map(col, edge_list.columns)
    oriented = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = stage(oriented.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_down").alias("lower"), count("*").alias("neighbours")
    )
    return degrees.filter("lower > 0 AND neighbours > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    joined = join_lookup(edges, min_neighbours, ["low"], "left", spread_by=["high"])
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )
    joined = join_lookup(
        edges, min_neighbours, ["high"], spread_by=["low"], row_count="degree"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
