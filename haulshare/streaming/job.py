"""Shared streaming utilities: a file source with an explicit schema, checkpointing, and exactly-once table writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from haulshare.errors import explaining_absence
from haulshare.schemas import SCHEMAS
from haulshare.session import default_settings, get_shuffle_partitions
from haulshare.sources.tables import Table

# State grows with the data, so keep it on executor disk rather than on the heap, and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_folder(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using the declared schema of the input ``table``."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_batch}
    with explaining_absence("The folder to watch", folder):
        return (
            spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)
        )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain their tables and checkpoint under ``folder``.

    Spark replays the last batch on restart. Table writes are idempotent per batch id, so nothing is counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before batches are written."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one prepared batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result over all batches written so far."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("append")
            .foreachBatch(self.store)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # A streaming query copies the session config on start, so these settings are only needed during this call.
        with default_settings(stream.sparkSession, _ROCKSDB_STATE_CONF):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


def deduplicate_stream(stream: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Deduplicate a stream by ``key``, emitting each key in the first batch that contains it.

    Deduplicating in one step would shuffle all duplicates of a key to one task. To avoid this skew, rows are first
    salted with the hash of ``spread_by`` and deduplicated per key and salt, then deduplicated by key alone.
    """
    salt = pmod(xxhash64(spread_by), lit(get_shuffle_partitions(stream.sparkSession)))
    return (
        stream.withColumn("_salt", salt)
        .dropDuplicates([key, "_salt"])
        .drop("_salt")
        .dropDuplicates([key])
    )


def add_to_totals(
    table: Table, increments: DataFrame, key_cols: Sequence[str], batch_id: int
) -> None:
    """Idempotently add a batch to running totals. The first non-key column is a row count; keys at 0 are dropped."""
    if table.has_batch(batch_id):
        return
    measures = increments.drop(*key_cols).columns
    combined = (
        increments
        if table.last_batch() is None
        else table.read().unionByName(increments)
    )
    totals = combined.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    table.replace(totals.filter(col(measures[0]) != 0), batch_id)
