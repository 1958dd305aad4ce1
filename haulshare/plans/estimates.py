"""Estimation queries, using sketches where exact results are too expensive and models where data is missing."""

from pyspark.sql import DataFrame, SparkSession

from haulshare.models import anomalies, equipment_type, forecast, value_clusters, values
from haulshare.operators import ledger, sketches
from haulshare.operators.frames import as_doubles
from haulshare.session import new_work_folder
from haulshare.sources.fleet import Fleet
from haulshare.sources.tables import Table


def approx_plate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one plate sketch per month and brand, then estimate distinct vehicles per month, per year and overall."""
    table = Table(spark, new_work_folder(spark, "plate_sketches"))
    return sketches.estimate_plates_by_period(
        table.replace(sketches.build_plate_sketches(Fleet(spark, data_dir).ledger()))
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge quartiles and outlier fences per month and equipment type."""
    return sketches.estimate_outlier_fences(Fleet(spark, data_dir).ledger())


def approx_equal_count_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly tier boundaries that split vehicles with a known value into deciles."""
    return sketches.estimate_quantile_edges(Fleet(spark, data_dir).reported())


def approx_heavy_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (placeholder and junk plates): all with at least 0.2% of charges, and none below 0.1%."""
    return sketches.find_frequent_plates(Fleet(spark, data_dir).ledger())


def natural_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleet's equipment values into five tiers."""
    return as_doubles(
        value_clusters.cluster_value_tiers(Fleet(spark, data_dir).reported())
    )


def depreciation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate depreciation per vehicle model, to help predict when vehicles move to a cheaper tier."""
    return values.depreciation_curves(Fleet(spark, data_dir).ledger())


def value_estimation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's value from other vehicles, so that those with a missing value can still be charged."""
    return values.estimate_values(Fleet(spark, data_dir).asset_months())


def equipment_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's class from other vehicles, to impute missing equipment types."""
    return equipment_type.classify_vehicles(Fleet(spark, data_dir).ledger())


def fund_payment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fund's monthly charges six months ahead, with a backtest on the last six months."""
    return forecast.forecast_funds(Fleet(spark, data_dir).ledger())


def charge_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all charges for review by how anomalous they are for their vehicle, entry type and season."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(
        anomalies.score_charges(ledger.enrich(fleet.ledger(), fleet.registry()))
    )
