"""Data quality queries that detect invalid data, duplicates and outliers in the ledger."""

from pyspark.sql import DataFrame, SparkSession

from haulshare.operators import audits, outliers, trimming
from haulshare.operators.frames import as_doubles
from haulshare.session import checkpoint
from haulshare.sources.fleet import Fleet


def ledger_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw ledger for missing, numeric, distinct and overlong values."""
    return audits.cell_profile(Fleet(spark, data_dir).table("charge_ledger"))


def money_text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover amounts and values entered as Brazilian currency strings, which the standard load converts to zero."""
    return as_doubles(
        audits.recover_money_text(Fleet(spark, data_dir).table("charge_ledger"))
    )


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger charges and the amount overbilled."""
    return as_doubles(
        audits.repeated_charges(Fleet(spark, data_dir).table("charge_ledger"))
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the fund reports, showing what is dropped at each stage."""
    return as_doubles(audits.reconcile(Fleet(spark, data_dir).ledger()))


def value_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count charges per month by equipment value source: original, backfilled, registry or missing."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(audits.value_source_coverage(fleet.ledger(), fleet.registry()))


def fund_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount shifted between funds by attributing a plate's entire monthly payment to its first fund."""
    return as_doubles(audits.fund_attribution_gap(Fleet(spark, data_dir).ledger()))


def ledger_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger vehicles with the registry, reporting unmatched vehicles and value discrepancies."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(audits.match_registry(fleet.ledger(), fleet.registry()))


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly payment outliers using fleet-wide quartiles."""
    payments = (
        Fleet(spark, data_dir)
        .reported()
        .select("month_label", "license_plate", "tier", "current_payment")
    )
    return as_doubles(outliers.find_outliers(checkpoint(payments), "current_payment"))


def charge_outliers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual charges that are outliers for their fund and entry type."""
    return as_doubles(outliers.charge_outliers(Fleet(spark, data_dir).ledger()))


def value_outliers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in recorded values per model and year, to catch typos that backfilling would propagate."""
    return as_doubles(outliers.value_outliers(Fleet(spark, data_dir).ledger()))


def repeated_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical charge per entry type by iteratively removing outliers until none remain."""
    charges = outliers.numeric_charges(Fleet(spark, data_dir).ledger())
    return as_doubles(
        trimming.trim_outliers(charges, "transaction_amount", "entry_type")
    )
