"""Streaming job that watches a filesystem drop folder for ledger files and registry workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulshare.jobs.folder_sync import FolderSync
from haulshare.operators import asset_months
from haulshare.session import stage
from haulshare.sources.drop_folder import DEFAULT_PATTERNS, Patterns
from haulshare.streaming.job import StreamJob


class WatchedFolderSync(StreamJob):
    """Keeps ``asset_months``, ``registry_master`` and ``quarantine`` in sync with the listings from ``watch_files``.

    Files are tracked by path, size and modification time rather than by batch. Loaded files are skipped, batch replays
    are idempotent, and a file that is redelivered, or was read while partially written, replaces its previous version.
    The tables are shared with ``FolderSync``, which can update them while the stream is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of_year: int | None = None,
        patterns: Patterns = DEFAULT_PATTERNS,
    ):
        super().__init__(spark, folder)
        self.tables = FolderSync(spark, folder, as_of_year, patterns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch: each action would list the folder again, and a sync needs a consistent snapshot.
        self.tables.sync(stage(batch))

    def read(self) -> DataFrame:
        """The asset-months, each with its plate's ``registry_value`` in the master, if any."""
        values = self.tables.master.read().select(
            "license_plate", col("equipment_value").alias("registry_value")
        )
        return (
            self.tables.read()
            .join(values, "license_plate", "left")
            .select(*asset_months.COLUMNS, "registry_value")
        )
