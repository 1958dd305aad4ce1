"""Repair the data quality issues found by the audits and write the corrected ledger with a full change log."""

from pyspark.sql import DataFrame

from haulshare.operators import repair
from haulshare.session import run_concurrently, stage
from haulshare.sources.tables import Table


def repair_ledger(raw: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the ``change_log`` and ``dropped_copies`` tables, then ``ledger``, and return the repaired ledger.

    Pass the output folder to ``report_run.run_ledger_report`` to report on the result.
    """
    spark = raw.sparkSession
    repaired = stage(repair.repair_charges(raw))
    run_concurrently(
        spark,
        lambda: Table(spark, f"{output_folder}/change_log").replace(
            repair.change_log(repaired)
        ),
        lambda: Table(spark, f"{output_folder}/dropped_copies").replace(
            repair.dropped_duplicates(raw, repaired)
        ),
    )
    return Table(spark, f"{output_folder}/ledger").replace(repaired.drop("changes"))
