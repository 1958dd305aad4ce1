"""Entity resolution for plates that belong to the same vehicle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number

from haulshare.functions.vehicles import canonical_plate
from haulshare.operators.components import connected_components
from haulshare.operators.joins import join_lookup
from haulshare.session import checkpoint


def spelling_variants(ledger: DataFrame) -> DataFrame:
    """Return the plates that differ from another only by hyphens, spaces or old versus new plate format."""
    plate_window = Window.partitionBy("canonical_plate")
    frequency_window = plate_window.orderBy(desc("charges"), "license_plate")
    return (
        ledger.groupBy("license_plate")
        .agg(count("*").alias("charges"))
        .withColumn("canonical_plate", canonical_plate(col("license_plate")))
        .dropna(subset="canonical_plate")
        .select(
            "license_plate",
            "canonical_plate",
            count("*").over(plate_window).alias("spellings"),
            "charges",
            (row_number().over(frequency_window) == 1).alias("is_main"),
        )
        .filter("spellings > 1")
    )


def identity_groups(registry_rows: DataFrame) -> DataFrame:
    """Return one row per registry plate, with its connected component of plates linked by shared chassis numbers.

    ``registry_rows`` has ``license_plate``, ``chassis`` and ``equipment_value``. Each plate is linked only to the
    lowest plate of its chassis, so the edge count stays linear even if a million rows share a placeholder chassis.
    """
    plate = col("license_plate")
    max_value = F.max("equipment_value").alias("equipment_value")
    plate_chassis_pairs = checkpoint(
        registry_rows.groupBy(plate, "chassis").agg(max_value)
    )
    with_chassis = plate_chassis_pairs.dropna(subset="chassis")
    chassis_stats = with_chassis.groupBy("chassis").agg(
        F.min(plate).alias("lowest"), count("*").alias("plates")
    )
    edges = join_lookup(
        with_chassis,
        chassis_stats.filter("plates > 1"),
        ["chassis"],
        spread_by=["license_plate"],
        row_count="plates",
    )
    roots = connected_components(edges.select(plate, "lowest")).toDF(
        "license_plate", "root"
    )
    members = checkpoint(
        plate_chassis_pairs.groupBy(plate)
        .agg(max_value)
        .join(roots, "license_plate", "left")
        .select(plate, coalesce("root", plate).alias("group_plate"), "equipment_value")
    )
    group_stats = members.groupBy("group_plate").agg(
        count("*").alias("group_size"), F.max("equipment_value").alias("group_value")
    )
    joined = join_lookup(
        members,
        group_stats,
        ["group_plate"],
        spread_by=["license_plate"],
        row_count="group_size",
    )
    return joined.drop("equipment_value")
