"""Fit depreciation curves and estimate missing equipment values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exp,
    isnotnull,
    lit,
    log,
    median,
    mode,
    nullif,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    when,
)

from haulshare.functions import vehicles
from haulshare.functions.figures import coalesce_zero, ratio
from haulshare.functions.months import label_year
from haulshare.models.peers import WHOLE_FLEET, with_peer_sums
from haulshare.operators.tariffs import DEFAULT_TARIFF, Tariff
from haulshare.session import checkpoint

# Shrinkage weights of a broader group's estimate relative to a narrower group's own data. The level weight is in
# vehicles; the slope weight is in squared years of deviation from the mean age.
_LEVEL_WEIGHT = 0.3
_SLOPE_WEIGHT = 500.0


def depreciation_curves(ledger: DataFrame, min_observations: int = 30) -> DataFrame:
    """Estimate the value when new and yearly retention rate per brand and model, by least squares on log value."""
    age = col("age")
    log_value = log("equipment_value")
    brand_model = vehicles.brand_model(col("equipment_brand"), col("equipment_model"))
    return (
        ledger.withColumn("age", _age_when_charged("manufacture_year"))
        .filter((col("equipment_value") > 0) & age.isNotNull())
        .groupBy(brand_model.alias("brand_model"))
        .agg(
            count("*").alias("observations"),
            exp(regr_intercept(log_value, age)).alias("new_value"),
            exp(regr_slope(log_value, age)).alias("yearly_retention"),
            (F.min(age) < F.max(age)).alias("ages_differ"),
        )
        .filter((col("observations") >= min_observations) & col("ages_differ"))
        .drop("ages_differ")
    )


def estimate_values(
    asset_months: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Return one row per plate with its median known value and leave-one-out estimates of its value and tier.

    Log value is modelled as linear in age. The regression is fitted by fleet, type, brand and model, with each fit
    shrunk towards the previous one, so a rare or unknown model falls back smoothly to the broader group.
    """
    age = col("age")
    log_value = log("known_value")
    has_age_and_value = age.isNotNull() & log_value.isNotNull()
    terms = {"count": log_value.isNotNull().cast("int"), "total": log_value} | {
        name: when(has_age_and_value, term)
        for name, term in {
            "n": lit(1),
            "x": age,
            "y": log_value,
            "xx": age * age,
            "xy": age * log_value,
        }.items()
    }
    features = {
        "type": col("type"),
        "brand": col("brand"),
        "model": concat_ws("|", "brand", "model"),
    }
    hierarchy_depth = array_position(lit([WHOLE_FLEET, *features]), col("trait"))
    peer_stats = (
        with_peer_sums(checkpoint(_summarise_vehicles(asset_months)), features, terms)
        .groupBy("license_plate", "known_value", "age")
        .agg(sort_array(collect_list(struct(hierarchy_depth, *terms))).alias("levels"))
    )
    initial_fit = struct(
        lit(None).cast("double").alias("level"), lit(0.0).alias("slope")
    )
    estimate = exp(aggregate("levels", initial_fit, _refine_linear_estimate)["level"])
    tier = when(isnotnull("estimated_value"), tariff.label_of(col("estimated_value")))
    estimated = peer_stats.select(
        "license_plate", "known_value", estimate.alias("estimated_value")
    )
    return estimated.withColumn("estimated_tier", tier)


def _age_when_charged(year_col: str) -> Column:
    return vehicles.age(col(year_col), label_year(col("month_label")).cast("int"))


def _summarise_vehicles(asset_months: DataFrame) -> DataFrame:
    value = col("equipment_value")
    labels = {
        "type": nullif("equipment_type", lit(vehicles.UNKNOWN_TYPE)),
        "brand": vehicles.normalize_label(col("equipment_brand")),
        "model": vehicles.normalize_label(col("equipment_model")),
    }
    return asset_months.groupBy("license_plate").agg(
        median(when(value > 0, value.cast("double"))).alias("known_value"),
        median(_age_when_charged("fleet_year_base")).alias("age"),
        *(
            mode(label, deterministic=True).alias(name)
            for name, label in labels.items()
        ),
    )


def _refine_linear_estimate(broader: Column, peers: Column) -> Column:
    """Return a peer group's slope and level (log value at the vehicle's age), shrunk towards the broader estimate."""
    mean_age = ratio(peers["x"], peers["n"])
    mean_log = ratio(peers["y"], peers["n"])
    ss_xx = coalesce_zero(peers["xx"] - peers["x"] * mean_age)
    ss_xy = coalesce_zero(peers["xy"] - peers["x"] * mean_log)
    slope = (ss_xy + broader["slope"] * _SLOPE_WEIGHT) / (ss_xx + _SLOPE_WEIGHT)
    peer_level = coalesce(
        mean_log + slope * (col("age") - mean_age),
        ratio(peers["total"], peers["count"]),
    )
    shrunk_level = (peer_level * peers["count"] + broader["level"] * _LEVEL_WEIGHT) / (
        peers["count"] + _LEVEL_WEIGHT
    )
    return struct(
        coalesce(shrunk_level, peer_level, broader["level"]).alias("level"),
        slope.alias("slope"),
    )
