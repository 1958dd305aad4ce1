"""Queries that take the ledger from raw charges to stored asset-months."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulshare.jobs.asset_month_table import AssetMonthTable, build_asset_months
from haulshare.jobs.ledger_repair import repair_ledger
from haulshare.jobs.restatement import RegistryRestatement
from haulshare.operators import calendar, ledger
from haulshare.operators.frames import as_doubles
from haulshare.operators.registry import master, valid_rows
from haulshare.plans.vehicles import NEW_SHEETS_SINCE
from haulshare.session import new_work_folder, stage
from haulshare.sources.fleet import REPORT_YEAR, Fleet

LATE_BATCH_SINCE = datetime(2025, 7, 1, tzinfo=UTC)
SHEETS_WITHDRAWN_BEFORE = datetime(2023, 1, 1, tzinfo=UTC)


def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all charges with parsed numbers, normalised plates, equipment classes and default labels."""
    return as_doubles(
        Fleet(spark, data_dir).ledger().select("row_seq", *ledger.CHARGE_COLUMNS)
    )


def ledger_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in each charge's missing equipment value and years, and record the source of the value."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(
        ledger.enrich(
            fleet.ledger().select("row_seq", *ledger.CHARGE_COLUMNS), fleet.registry()
        )
    )


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger, repair currency strings, plates and months, then write and return the result."""
    return as_doubles(
        repair_ledger(
            Fleet(spark, data_dir).table("charge_ledger"),
            new_work_folder(spark, "repair"),
        )
    )


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's month labels in chronological order, with malformed labels last."""
    return calendar.month_calendar(Fleet(spark, data_dir).ledger())


def asset_month_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the asset-month table (one row per month and plate) that all reports read."""
    return as_doubles(
        build_asset_months(
            spark, data_dir, new_work_folder(spark, "asset_months"), REPORT_YEAR
        )
    )


def asset_month_upsert(
    spark: SparkSession, data_dir: str, since: datetime = LATE_BATCH_SINCE
) -> DataFrame:
    """Store the asset-months as they stood at ``since``, merge the later charges in, and show what these changed."""
    fleet = Fleet(spark, data_dir)
    charges = fleet.ledger()
    registry = stage(fleet.registry())
    is_late = ledger.posted_since(since)
    table = AssetMonthTable(spark, new_work_folder(spark, "asset_months"), REPORT_YEAR)
    table.merge(charges.filter(~is_late), registry, "opening")
    table.merge(charges.filter(is_late), registry, "late")
    return as_doubles(table.read_with_changes("late"))


def as_of_year_rollover(
    spark: SparkSession, data_dir: str, old_year: int = REPORT_YEAR
) -> DataFrame:
    """Store the asset-months at a year's end, merge the next year's charges in, and show how every row has aged."""
    fleet = Fleet(spark, data_dir)
    path = new_work_folder(spark, "asset_months")
    charges = fleet.ledger()
    registry = stage(fleet.registry())
    is_new = ledger.posted_since(datetime(old_year + 1, 1, 1, tzinfo=UTC))
    AssetMonthTable(spark, path, old_year).merge(
        charges.filter(~is_new), registry, "old_year"
    )
    table = AssetMonthTable(spark, path, old_year + 1)
    table.merge(charges.filter(is_new), registry, "new_year")
    return as_doubles(table.read_with_earlier_ages("new_year", old_year))


def registry_change_restatement(
    spark: SparkSession,
    data_dir: str,
    new_since: datetime = NEW_SHEETS_SINCE,
    withdrawn_before: datetime = SHEETS_WITHDRAWN_BEFORE,
) -> DataFrame:
    """Store the asset-months under the older registry sheets, restate them as new ones come and the oldest go."""
    fleet = Fleet(spark, data_dir)
    modified_at = col("modified_at")
    vehicles = valid_rows(fleet.registry_rows())
    restatement = RegistryRestatement(
        spark, new_work_folder(spark, "restatement"), REPORT_YEAR
    )
    restatement.start(fleet.ledger(), master(vehicles.filter(modified_at < new_since)))
    restatement.apply(stage(master(vehicles.filter(modified_at >= withdrawn_before))))
    return as_doubles(restatement.read_with_changes())
