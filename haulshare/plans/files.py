"""Queries on the raw files in the drop folder."""

from pyspark.sql import DataFrame, SparkSession

from haulshare.jobs import file_load
from haulshare.jobs.report_run import run_folder_report, run_ledger_report
from haulshare.jobs.resumable_load import ResumableLoad
from haulshare.operators.frames import as_doubles
from haulshare.session import new_work_folder
from haulshare.sources import drop_folder
from haulshare.sources.fleet import REPORT_YEAR


def source_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source file once, with its size and the role inferred from its name."""
    return drop_folder.discover_files(drop_folder.read_files(spark, data_dir))


def source_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable ledger files, registry workbooks and sheets, with the error to report to their senders."""
    return drop_folder.DecodedFiles(drop_folder.read_files(spark, data_dir)).problems()


def ledger_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV ledgers with varying headers into one typed table, quarantining malformed files."""
    files = drop_folder.read_files(spark, data_dir)
    output_dir = new_work_folder(spark, "csv_ledgers")
    return as_doubles(
        file_load.ingest_ledgers(files, output_dir, [drop_folder.LEDGER_CSV])
    )


def ledger_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each ledger workbook's MASTER_DATA sheet into one typed table, quarantining malformed workbooks."""
    files = drop_folder.read_files(spark, data_dir)
    output_dir = new_work_folder(spark, "workbook_ledgers")
    return as_doubles(
        file_load.ingest_ledgers(files, output_dir, [drop_folder.LEDGER_WORKBOOK])
    )


def registry_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable registry workbook sheets into one raw table."""
    return file_load.ingest_registry(
        drop_folder.read_files(spark, data_dir),
        new_work_folder(spark, "registry_files"),
    )


def resumable_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder in two runs, the second resuming where the first stopped, and return the load log."""
    files = drop_folder.read_files(spark, data_dir)
    output_dir = new_work_folder(spark, "file_load")
    ResumableLoad(spark, output_dir, min_batches=2).run(files, max_batches=1)
    return ResumableLoad(spark, output_dir).run(files)


def folder_to_asset_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load on a raw folder: discover files, decode, clean, enrich and aggregate by month and plate."""
    return as_doubles(
        file_load.load_folder(
            spark, data_dir, new_work_folder(spark, "folder_load"), REPORT_YEAR
        )
    )


def folder_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables and the CSV export directly from the raw files, and return the manifest."""
    return run_folder_report(
        spark, data_dir, new_work_folder(spark, "folder_report"), as_of_year=REPORT_YEAR
    )


def loaded_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder into ledger and registry tables, write the full report from them, and return the manifest."""
    work_dir = new_work_folder(spark, "loaded_report")
    ResumableLoad(spark, work_dir).run(drop_folder.read_files(spark, data_dir))
    return run_ledger_report(
        spark, work_dir, f"{work_dir}/report", as_of_year=REPORT_YEAR
    )
