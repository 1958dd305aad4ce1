"""Naive Bayes classification of vehicles as tractor, trailer or other, using brand, model, year and value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    log2,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from haulshare.functions.vehicles import (
    TRACTOR,
    TRAILER,
    UNKNOWN_TYPE,
    base_year,
    normalize_label,
)
from haulshare.models.peers import WHOLE_FLEET, with_peer_sums
from haulshare.session import checkpoint

OTHER = "OUTRO"
CLASSES = (TRAILER, TRACTOR, OTHER)


def classify_vehicles(ledger: DataFrame) -> DataFrame:
    """Return one row per plate with its most frequent recorded class and a leave-one-out prediction."""
    vehicles = checkpoint(_most_frequent_attributes(ledger))
    # The first run of letters or digits approximates the series, which covers unseen models: "VQ 365 6X2" gives "VQ".
    series = regexp_replace(
        regexp_extract("model", r"\p{L}+|\p{N}+", 0), r"\p{N}+", "9"
    )
    features = {name: col(name) for name in ("brand", "model", "year", "value")} | {
        "series": series
    }
    peers = with_peer_sums(
        vehicles,
        features,
        {name: (col("known_type") == name).cast("int") for name in CLASSES},
    )
    class_total = sum(map(col, CLASSES))
    is_fleet_row = col("trait") == WHOLE_FLEET

    def log_likelihood(name: str) -> Column:
        # Smooth class probabilities towards the fleet prior, so a feature value with no peers has no effect.
        prior = col(f"prior_{name}")
        probability = (col(name) + prior) / (class_total + 1)
        return log(F.max(prior)) + F.sum(when(~is_fleet_row, log(probability / prior)))

    priors = {
        f"prior_{name}": F.max(
            when(is_fleet_row, (col(name) + 1) / (class_total + len(CLASSES)))
        ).over(Window.partitionBy("license_plate"))
        for name in CLASSES
    }
    scores = (
        peers.withColumns(priors)
        .groupBy("license_plate", "known_type")
        .agg(*(exp(log_likelihood(name)).alias(name) for name in CLASSES))
    )
    best = greatest(
        *(struct(col(name).alias("odds"), lit(name).alias("name")) for name in CLASSES)
    )
    prediction = {
        "predicted_type": best["name"],
        "confidence": best["odds"] / class_total,
    }
    return scores.withColumns(prediction).drop(*CLASSES)


def _most_frequent_attributes(ledger: DataFrame) -> DataFrame:
    """Return each plate's most frequent known class, brand, model, five-year bucket and log-scale value bucket."""
    equipment_type = col("equipment_type")
    value = col("equipment_value")
    variant_counts = ledger.groupBy(
        "license_plate",
        equipment_type,
        "equipment_brand",
        "equipment_model",
        floor(base_year(col("model_year"), col("manufacture_year")) / 5).alias("year"),
        floor(log2(value) * 2).alias("value"),
    ).agg(count("*").alias("charges"))
    attributes = {
        "known_type": when(equipment_type.isin(TRACTOR, TRAILER), equipment_type).when(
            equipment_type != UNKNOWN_TYPE, OTHER
        ),
        "brand": normalize_label(col("equipment_brand")),
        "model": normalize_label(col("equipment_model")),
        "year": col("year").cast("string"),
        "value": col("value").cast("string"),
    }
    sort_key = when(isnotnull("text"), struct(-col("charges"), "text"))
    return (
        variant_counts.withColumns(attributes)
        .unpivot(["license_plate", "charges"], list(attributes), "attribute", "text")
        .groupBy("license_plate", "attribute", "text")
        .agg(F.sum("charges").alias("charges"))
        .groupBy("license_plate")
        .agg(
            *(
                min_by("text", when(col("attribute") == name, sort_key)).alias(name)
                for name in attributes
            )
        )
    )
