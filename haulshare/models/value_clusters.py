"""Derive value tiers by k-means clustering on log equipment value."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    transform,
)

from haulshare.functions.figures import ratio
from haulshare.operators.quantiles import exact_quantiles
from haulshare.session import checkpoint, get_rows_per_task


def cluster_value_tiers(
    priced: DataFrame, num_tiers: int = 5, max_iterations: int = 20
) -> DataFrame:
    """Return one row per non-empty cluster with its centroid, value range, size and revenue-neutral fee.

    Centroids are initialised at evenly spaced exact quantiles, so the result is deterministic. Each iteration runs one
    aggregation over the distinct values and collects only one row per centroid to the driver.
    """
    value = col("equipment_value")
    points = checkpoint(
        priced.filter(value > 0)
        .groupBy(value)
        .agg(count("*").alias("rows"), F.sum("current_payment").alias("paid"))
        .withColumn("value", log(value))
    )
    # Scale the partition count to the number of distinct values. With a single partition, iterations need no shuffle.
    points = points.coalesce(
        points.count() // get_rows_per_task(priced.sparkSession) + 1
    )
    quantiles = {
        f"centre_{index}": round(Decimal(2 * index + 1) / (2 * num_tiers), 12)
        for index in range(num_tiers)
    }
    centroids = [
        centroid or 0.0
        for centroid in exact_quantiles(points, quantiles).select(*quantiles).first()
    ]
    for _ in range(max_iterations - 1):
        cluster_means = dict(
            _assign_and_summarise_clusters(points, centroids)
            .select("tier_no", "centre")
            .collect()
        )
        new_centroids = [
            cluster_means.get(tier_no, centroid)
            for tier_no, centroid in enumerate(centroids, start=1)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return (
        _assign_and_summarise_clusters(points, centroids)
        .withColumn("centre", exp("centre"))
        .withColumnRenamed("centre", "centre_value")
    )


def _assign_and_summarise_clusters(
    points: DataFrame, centroids: list[float]
) -> DataFrame:
    """Assign each point to its nearest centroid and aggregate per cluster. Ties go to the lower tier number."""
    point, weight = col("value"), col("rows")
    distances = transform(lit(centroids), lambda centroid: F.abs(point - centroid))
    # Clamp the mean: if rounding shifted it away from identical points, a duplicate centroid would capture them all.
    mean = greatest(
        F.min(point), least(F.max(point), F.sum(point * weight) / F.sum(weight))
    )
    return points.groupBy(
        array_position(distances, array_min(distances)).cast("int").alias("tier_no")
    ).agg(
        mean.alias("centre"),
        F.min("equipment_value").alias("lowest_value"),
        F.max("equipment_value").alias("highest_value"),
        F.sum(weight).alias("asset_months"),
        ratio(F.sum("paid"), F.sum(weight)).alias("mean_payment"),
    )
