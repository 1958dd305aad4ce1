"""Queries on the vehicle registry, vehicle identity and vehicle history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulshare.jobs.registry_table import RegistryTable, build_registry_master
from haulshare.operators import composition, history, model_names, plates, registry
from haulshare.operators.frames import as_doubles
from haulshare.session import new_work_folder
from haulshare.sources.fleet import Fleet

NEW_SHEETS_SINCE = datetime(2025, 1, 1, tzinfo=UTC)


def registry_column_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the plate, value and year columns of each registry sheet, or report why the sheet is skipped."""
    layouts = registry.resolve_columns(Fleet(spark, data_dir).table("registry_sheets"))
    return layouts.select(
        "sheet_id",
        "plate_col",
        "value_col",
        "manufacture_year_col",
        "model_year_col",
        "status",
    )


def registry_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid vehicle rows of all registry sheets as one typed, deduplicated table."""
    rows = registry.valid_rows(Fleet(spark, data_dir).registry_rows())
    return as_doubles(
        rows.select(
            "sheet_id", "row_no", "license_plate", *registry.MEASURES
        ).distinct()
    )


def registry_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the registry master table, which holds the best value and years per plate."""
    return as_doubles(
        build_registry_master(spark, data_dir, new_work_folder(spark, "registry"))
    )


def registry_master_upsert(
    spark: SparkSession, data_dir: str, since: datetime = NEW_SHEETS_SINCE
) -> DataFrame:
    """Write the master table as of ``since``, upsert the later sheets, and report the resulting changes."""
    rows = registry.valid_rows(Fleet(spark, data_dir).registry_rows())
    is_new = col("modified_at") >= since
    table = RegistryTable(spark, new_work_folder(spark, "registry"))
    table.merge(registry.master(rows.filter(~is_new)), "opening")
    table.merge(registry.master(rows.filter(is_new)), "new")
    return as_doubles(table.read_with_changes("new"))


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plates with conflicting values across registry sheets, so the choice of the maximum can be reviewed."""
    return as_doubles(
        registry.find_conflicts(
            registry.valid_rows(Fleet(spark, data_dir).registry_rows())
        )
    )


def plate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registry plates linked by shared chassis numbers, revealing re-plated vehicles and misaligned rows."""
    return as_doubles(
        plates.identity_groups(
            registry.read_fields(Fleet(spark, data_dir).registry_rows())
        )
    )


def plate_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that reports count more than once because their plate has several spellings."""
    return plates.spelling_variants(Fleet(spark, data_dir).ledger())


def model_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand and model spelling in the ledger to its canonical name."""
    return model_names.match_names(Fleet(spark, data_dir).ledger())


def top_matched_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common models per fund and tier across all months, grouped by canonical name."""
    fleet = Fleet(spark, data_dir)
    matched_df = model_names.with_matched_names(
        fleet.reported(), model_names.match_names(fleet.ledger())
    )
    return composition.top_models(matched_df, by_month=False)


def asset_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's age, total payments, entry type, brand and model."""
    return as_doubles(composition.asset_profiles(Fleet(spark, data_dir).reported()))


def plate_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's history as contiguous periods in the same value tier."""
    return as_doubles(history.tier_spells(Fleet(spark, data_dir).reported()))


def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active (cost-sharing), new, returning and churned vehicles for each month."""
    return history.turnover(Fleet(spark, data_dir).ledger())
