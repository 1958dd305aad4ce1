"""Load a drop folder in batches, so an interrupted run can resume without skipping or duplicating files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64

from haulshare.session import run_concurrently, stage
from haulshare.sources import drop_folder
from haulshare.sources.drop_folder import (
    DEFAULT_PATTERNS,
    OUTCOME_SCHEMA,
    VERSION_COLUMNS,
    Patterns,
    DecodedFiles,
)
from haulshare.sources.tables import Table

_LOG_SCHEMA = (
    f"{OUTCOME_SCHEMA}, size_bytes bigint, modified_at timestamp, batch bigint"
)


class ResumableLoad:
    """Appends files to the ``ledger`` and ``registry_rows`` tables and records each attempt in ``load_log``.

    A batch is committed once it is in the log. A restart reruns the first uncommitted batch with the currently pending
    files and overwrites any partial output of that batch, so it is safe even if the folder has changed since. A failed
    file is retried when its size or modification time changes; a file that produced rows is never loaded twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        patterns: Patterns = DEFAULT_PATTERNS,
        files_per_batch: int = 1_000_000,
        min_batches: int = 1,
    ):
        self.spark = spark
        self.patterns = patterns
        self.files_per_batch = files_per_batch
        self.min_batches = min_batches
        self.ledger = Table(spark, f"{output_folder}/ledger")
        self.registry_rows = Table(spark, f"{output_folder}/registry_rows")
        self.log = Table(spark, f"{output_folder}/load_log", _LOG_SCHEMA)

    def run(self, files: DataFrame, max_batches: int | None = None) -> DataFrame:
        """Load pending files, stopping after ``max_batches`` if set, and return each file's latest outcome."""
        log = self.log.read()
        first_batch_id = int(self.log.last_batch() or 0) + 1
        new_versions = drop_folder.get_file_versions(files, self.patterns).join(
            log, VERSION_COLUMNS, "left_anti"
        )
        pending = stage(
            new_versions.join(
                log.filter("status != 'failed'"), "file_path", "left_anti"
            )
        )
        pending_count = pending.count()
        if (
            pending_count
            or self.ledger.has_batch(first_batch_id)
            or self.registry_rows.has_batch(first_batch_id)
        ):
            batch_count = max(
                self.min_batches, math.ceil(pending_count / self.files_per_batch)
            )
            for batch_index in range(batch_count)[:max_batches]:
                in_batch = pmod(xxhash64("file_path"), lit(batch_count)) == batch_index
                self._load(
                    files.filter(in_batch),
                    pending.filter(in_batch),
                    first_batch_id + batch_index,
                )

        latest_outcome = max_by(
            struct("role", "status", "stored_rows", "reason"), "batch"
        )
        return (
            self.log.read()
            .groupBy("file_path")
            .agg(latest_outcome.alias("latest"))
            .select("file_path", "latest.*")
        )

    def _load(self, files: DataFrame, pending: DataFrame, batch_id: int) -> None:
        decoded = DecodedFiles(
            drop_folder.filter_by_paths(files, pending), patterns=self.patterns
        )
        run_concurrently(
            self.spark,
            lambda: self.ledger.redo(decoded.ledger_rows(), batch_id),
            lambda: self.registry_rows.redo(decoded.registry_rows(), batch_id),
        )
        outcomes = decoded.outcomes().join(pending, "file_path")
        self.log.append(
            outcomes.withColumn("batch", lit(batch_id).cast("long")), batch_id
        )
