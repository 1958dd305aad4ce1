"""Streaming job that ingests registry workbooks as they arrive in the drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from haulshare.jobs.registry_table import RegistryTable
from haulshare.operators import registry
from haulshare.session import run_concurrently
from haulshare.sources import drop_folder
from haulshare.sources.drop_folder import Patterns, DecodedFiles
from haulshare.sources.tables import Table
from haulshare.streaming.job import StreamJob


class RegistryIngest(StreamJob):
    """Merges incoming registry workbooks into ``registry_master``, and records unreadable input in ``skipped``.

    Every attempted file is recorded in ``load_log``, so a file delivered twice is decoded and counted once. A batch
    checks only the log entries of earlier batches, so a replay selects the same new files as the original run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: Patterns = drop_folder.DEFAULT_PATTERNS,
    ):
        super().__init__(spark, folder)
        self.patterns = patterns
        self.master = RegistryTable(
            spark, f"{folder}/registry_master", counters=["files"]
        )
        self.skipped = Table(spark, f"{folder}/skipped")
        self.log = Table(
            spark,
            f"{folder}/load_log",
            f"{drop_folder.OUTCOME_SCHEMA}, batch_id bigint",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        processed_files = self.log.read().filter(col("batch_id") < batch_id)
        new_files = drop_folder.filter_by_paths(batch, processed_files, "left_anti")
        decoded = DecodedFiles(new_files, [drop_folder.REGISTRY], self.patterns)
        by_plate = decoded.vehicles().groupBy("license_plate")
        updates = by_plate.agg(
            *registry.best_figures(), count_distinct("file_path").alias("files")
        )
        run_concurrently(
            self.spark,
            lambda: self.master.merge(updates, batch_id),
            lambda: self.skipped.append(decoded.skipped(), batch_id),
            lambda: self.log.append(
                decoded.outcomes().withColumn("batch_id", lit(batch_id).cast("long")),
                batch_id,
            ),
        )

    def read(self) -> DataFrame:
        return self.master.read()
