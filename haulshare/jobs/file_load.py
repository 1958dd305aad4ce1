"""Full loads of raw files into tables. Each job overwrites its tables under the output folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from haulshare.errors import InputError, explaining_bad_rows
from haulshare.jobs.asset_month_table import get_bucketed_table
from haulshare.operators import asset_months, ledger, registry
from haulshare.session import run_concurrently
from haulshare.sources import drop_folder, large_csv
from haulshare.sources.drop_folder import DEFAULT_PATTERNS, Patterns, DecodedFiles
from haulshare.sources.tables import CompactTable, Table


def load_consolidated_csv(
    spark: SparkSession, csv_path: str, output_folder: str
) -> DataFrame:
    """Load one very large CSV ledger, or a folder of its part files, into the ``ledger`` table and return its rows.

    ``record_no`` preserves source order, which determines attribute precedence downstream. A record that cannot be
    fully loaded raises ``InputError`` with its file and record number, and leaves the table unchanged.
    """
    records = large_csv.read_records(spark, csv_path, ledger.column_positions())
    with explaining_bad_rows():
        return CompactTable(spark, f"{output_folder}/ledger").replace(
            ledger.conform(records, ["record_no"])
        )


def ingest_ledgers(
    files: DataFrame,
    output_folder: str,
    roles: Sequence[str] = drop_folder.LEDGER_ROLES,
    patterns: Patterns = DEFAULT_PATTERNS,
) -> DataFrame:
    """Load the ledger files into the ``ledger`` table and return its rows. Failed files go to ``quarantine``."""
    decoded = DecodedFiles(files, roles, patterns)
    return _load(
        decoded,
        decoded.ledger_rows(),
        Table(files.sparkSession, f"{output_folder}/ledger"),
        output_folder,
    )


def ingest_registry(
    files: DataFrame, output_folder: str, patterns: Patterns = DEFAULT_PATTERNS
) -> DataFrame:
    """Load the registry workbooks into ``registry_rows`` and return its rows. Skipped inputs go to ``quarantine``."""
    decoded = DecodedFiles(files, [drop_folder.REGISTRY], patterns)
    table = Table(files.sparkSession, f"{output_folder}/registry_rows")
    return _load(decoded, decoded.registry_rows(), table, output_folder)


def load_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of_year: int | None = None,
    patterns: Patterns = DEFAULT_PATTERNS,
) -> DataFrame:
    """Build the ``asset_months`` table from a drop folder and return its rows. Failed inputs go to ``quarantine``."""
    decoded = DecodedFiles(
        drop_folder.read_files(spark, input_folder), patterns=patterns
    )
    return _load(
        decoded,
        decoded.asset_months(as_of_year),
        get_bucketed_table(spark, output_folder),
        output_folder,
    )


def load_consolidated_workbooks(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of_year: int | None = None,
    patterns: Patterns = DEFAULT_PATTERNS,
) -> DataFrame:
    """Load a ledger and a vehicle base that come as a few workbooks of any size, and return their asset-months.

    Writes the tables ``ledger``, ``registry_master`` and ``asset_months``. Broken registry sheets go to ``quarantine``.
    Each ledger file is a large share of all charges here, so an unreadable one raises ``InputError`` instead, and so
    does a folder without any; the three tables then stay as they were.
    """
    files = drop_folder.read_files(spark, input_folder)
    drop_folder.require_ledger(files, input_folder, patterns)
    decoded = DecodedFiles(files, patterns=patterns)
    quarantine = Table(spark, f"{output_folder}/quarantine").replace(decoded.problems())
    if (
        failure := quarantine.filter(col("role").isin(*drop_folder.LEDGER_ROLES))
        .orderBy("file_path")
        .first()
    ):
        raise InputError(
            f"The ledger is unreadable: {failure.file_path}: {failure.reason}."
        )

    charges, master = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_folder}/ledger").replace(decoded.ledger_rows()),
        lambda: Table(spark, f"{output_folder}/registry_master").replace(
            registry.master(decoded.vehicles())
        ),
    )
    asset_months_df = asset_months.build(
        charges, master, as_of_year, struct("file_path", "row_no")
    )
    return get_bucketed_table(spark, output_folder).replace(asset_months_df)


def _load(
    decoded: DecodedFiles, df: DataFrame, table: Table, output_folder: str
) -> DataFrame:
    quarantine = Table(table.spark, f"{output_folder}/quarantine")
    return run_concurrently(
        table.spark,
        lambda: table.replace(df),
        lambda: quarantine.replace(decoded.problems()),
    )[0]
