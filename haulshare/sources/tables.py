"""File-based result tables with atomic, idempotent writes.

Every write goes to a new numbered subfolder, a *commit*, which becomes visible once it has a ``_SUCCESS`` marker.
Nothing is overwritten or deleted, so readers never see a partial write and an interrupted job leaves the previous state
intact. Each table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, regexp_replace, when
from pyspark.sql.types import DecimalType, StructType

from haulshare import filesystem
from haulshare.errors import InputError
from haulshare.operators.frames import local_table
from haulshare.session import (
    estimate_bucket_count,
    default_settings,
    estimate_task_count,
)

UNCHANGED = "unchanged"

_FULL, _PART = "full", "part"
_COMMIT_GLOB = "[0-9]*-*-*"
# The success marker must be written last, so prevent Spark from writing it earlier.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# A catalog table's location cannot be escaped, so disable glob expansion instead.
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}
_MIN_KEYED_BUCKETS = 4
# A merge holds each stored row along with its previous state and incoming data, so it needs more tasks than a read.
_MERGE_GROWTH_FACTOR = 4


class _Commit(NamedTuple):
    number: int
    kind: str
    batch_id: str
    path: str

    @classmethod
    def at(cls, path: str) -> "_Commit":
        number, kind, batch_id = re.search(r"[/=](\d+)-(\w+)-([^/]+)\Z", path).groups()
        return cls(int(number), kind, batch_id, path)


class Table:
    """A Parquet table that supports full replacement and appends.

    ``schema`` is needed only to read the table before its first write.
    """

    file_format = "parquet"
    folder_prefix = ""
    write_options: dict[str, object] = {}
    read_options: dict[str, object] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._load(self._current_commits())

    def replace(self, rows: DataFrame, batch_id: int | str = "all") -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result."""
        return self._load([self._commit(rows, _FULL, batch_id)])

    def append(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append ``rows`` unless ``batch_id`` is already committed."""
        if not self.has_batch(batch_id):
            self._commit(rows, _PART, batch_id)

    def redo(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append ``rows``, superseding any earlier attempt with the same ``batch_id``."""
        self._commit(rows, _PART, batch_id)

    def read_batch(self, batch_id: int | str) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._load(self._batch_commits(batch_id)[-1:])

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return bool(self._batch_commits(batch_id))

    def last_batch(self) -> str | None:
        """Return the batch ID of the latest commit, or None if the table has never been written."""
        commits = self._commits()
        return commits[-1].batch_id if commits else None

    def location(self) -> str:
        """Return the latest commit's folder. After ``replace``, external tools can read the full table from it."""
        return self._commits()[-1].path

    def version(self) -> tuple[str, int] | None:
        """Return a version token that changes on every write, even if the table is deleted and recreated."""
        if self.last_batch() is None:
            return None
        return self.location(), filesystem.modified_at(
            self.spark, f"{self.location()}/_SUCCESS"
        )

    def _commits(self, pattern: str = _COMMIT_GLOB) -> list[_Commit]:
        markers = filesystem.glob(
            self.spark, self.path, f"{self.folder_prefix}{pattern}/_SUCCESS"
        )
        return [_Commit.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def _batch_commits(self, batch_id: int | str) -> list[_Commit]:
        return [
            commit
            for commit in self._commits(f"[0-9]*-*-{batch_id}")
            if commit.batch_id == str(batch_id)
        ]

    def _current_commits(self) -> list[_Commit]:
        commits = self._commits()
        last_full_index = max(
            (index for index, commit in enumerate(commits) if commit.kind == _FULL),
            default=0,
        )
        return sorted(
            {commit.batch_id: commit for commit in commits[last_full_index:]}.values()
        )

    def _commit(
        self, rows: DataFrame, kind: str, batch_id: int | str, **write_kwargs: object
    ) -> _Commit:
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise InputError(
                f"A batch id may hold only letters, digits, '_', '.' and '-', not {batch_id!r}."
            )
        attempts = filesystem.glob(
            self.spark, self.path, self.folder_prefix + _COMMIT_GLOB
        )
        number = _Commit.at(attempts[-1]).number + 1 if attempts else 1
        folder = f"{self.path}/{self.folder_prefix}{number:010d}-{kind}-{batch_id}"
        self._write(rows, folder, **write_kwargs)
        filesystem.touch(self.spark, f"{folder}/_SUCCESS")
        self.schema = rows.schema
        return _Commit.at(folder)

    def _write(self, rows: DataFrame, folder: str) -> None:
        self._writer(rows).save(folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.file_format).options(
            **self.write_options, **_NO_SUCCESS_MARKER_OPTIONS
        )

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._read_folders([commit.path for commit in commits])

    def _read_folders(self, folders: Sequence[str], **options: str) -> DataFrame:
        if folders:
            paths = list(map(filesystem.literal, folders))
            return self.spark.read.load(
                paths, self.file_format, self.schema, **self.read_options, **options
            )
        if self.schema is None:
            raise InputError(f"No table has been written at {self.path}.")
        return local_table(self.spark, [], self.schema)


class CompactTable(Table):
    """A Parquet table large enough to benefit from Zstandard compression. Also readable with ``Table``."""

    write_options = {"compression": "zstd"}


class CsvTable(Table):
    """A UTF-8 CSV table with a header. Preserves whitespace, quotes and newlines, and keeps empty strings distinct from null."""

    file_format = "csv"
    write_options = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Spark reads "" as null unless nullValue is set to something else; U+FFFF is a Unicode noncharacter.
    read_options = write_options | {"multiLine": True, "nullValue": "\uffff"}

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Spark zero-pads decimals to their scale. Trim them but keep one fractional digit, so readers do not infer integers.
        decimal_names = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, DecimalType)
        ]
        string_columns = {
            name: col(f"`{name.replace('`', '``')}`").cast("string")
            for name in decimal_names
        }
        trimmed_columns = {
            name: regexp_replace(column, r"(\.\d+?)0+\z", "$1")
            for name, column in string_columns.items()
        }
        return super()._writer(rows.withColumns(trimmed_columns))


class BucketedTable(Table):
    """A Parquet table that is bucketed and sorted by a key, and replaced in full on each write.

    Aggregations, joins and windows on that key need no shuffle, in this or any later application. Other tools can still
    read the folder as plain Parquet. The bucketing spec is passed to Spark through a short-lived catalog entry.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Reads use one task per bucket, so even a small table gets one bucket per core.
        target_buckets = max(
            estimate_bucket_count(rows),
            estimate_task_count(rows) or self.spark.sparkContext.defaultParallelism,
        )
        num_buckets = min(
            target_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = (
            self._writer(rows.repartition(num_buckets, self.key))
            .bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        with self._catalog_name() as name:
            writer.saveAsTable(
                name,
                path=filesystem.qualify_path(self.spark, folder),
                **_NO_GLOB_OPTIONS,
            )
        if any(
            name.endswith(".parquet") for name in filesystem.entries(self.spark, folder)
        ):
            filesystem.touch(self.spark, f"{folder}/_BUCKETS-{self.key}-{num_buckets}")
        else:
            # Spark writes no bucket files for an empty DataFrame, so write an empty file to preserve the schema.
            self._writer(local_table(self.spark, [], rows.schema)).save(
                folder, mode="append"
            )

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        unbucketed_rows = super()._load(commits)
        markers = (
            filesystem.glob(self.spark, commits[0].path, f"_BUCKETS-{self.key}-*")
            if len(commits) == 1
            else []
        )
        if not markers:
            return unbucketed_rows
        options = ", ".join(
            f"'{name}' = '{value}'" for name, value in _NO_GLOB_OPTIONS.items()
        )
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {markers[0].rpartition('-')[2]} BUCKETS"
        with self._catalog_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({unbucketed_rows.schema.toDDL()}) USING parquet OPTIONS ({options}) {bucket_spec} LOCATION :at",
                {"at": filesystem.qualify_path(self.spark, commits[0].path)},
            )
            return self.spark.table(name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique external table name and drop its catalog entry on exit. The data files are left intact."""
        name = f"haulshare_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


class PartitionedTable(Table):
    """A Parquet table partitioned by a low-cardinality column with known values, to enable partition pruning."""

    folder_prefix = "commit="

    def __init__(
        self, spark: SparkSession, path: str, column: str, values: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.column = column
        self.values = values

    def _write(self, rows: DataFrame, folder: str, values: Sequence[str] = ()) -> None:
        # Allow one open file per known partition value so tasks can skip sorting by the partition column.
        writer_conf = (
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(self.values) + 1)}
            if self.values
            else {}
        )
        with default_settings(rows.sparkSession, writer_conf):
            self._writer(rows).partitionBy(self.column).save(folder)
        written_values = {
            path.rpartition("=")[2]
            for path in filesystem.glob(self.spark, folder, f"{self.column}=*")
        }
        empty_partitions = [
            f"{folder}/{self.column}={value}"
            for value in values or self.values
            if value not in written_values
        ]
        if empty_partitions and not written_values:
            # Spark writes no partition files for an empty DataFrame, so write an empty file to preserve the schema.
            local_table(self.spark, [], rows.drop(self.column).schema).write.parquet(
                empty_partitions.pop()
            )
        for path in [folder, *empty_partitions]:
            filesystem.make_folder(self.spark, path)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return super()._read_folders(folders, basePath=self.path).drop("commit")


class KeyedTable(PartitionedTable):
    """A Parquet table that is hash-partitioned by a key and supports upserts and deletes by that key.

    Updates are copy-on-write: affected buckets are joined with the changed keys and rewritten in full, so a bucket's
    latest folder holds all of its rows. The bucket count is derived from the size of the first write and recomputed
    whenever the table has doubled in size.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "license_plate"):
        super().__init__(spark, path, "bucket")
        self.key = key

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._with_buckets()[0].drop(self.column)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, scanning only their buckets. ``keys`` should be materialized."""
        snapshot, num_buckets = self._with_buckets()
        candidate_rows = snapshot.filter(
            col(self.column).isin(self._touched(keys, num_buckets))
        )
        return candidate_rows.drop(self.column).join(keys, self.key, "left_semi")

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | str = "all",
        target_buckets: int | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result."""
        num_buckets = target_buckets or max(
            estimate_bucket_count(rows), _MIN_KEYED_BUCKETS
        )
        bucket_names = [
            f"{bucket_id}-of-{num_buckets}" for bucket_id in range(num_buckets)
        ]
        return self._load(
            [
                self._commit(
                    self._in_buckets(rows, num_buckets),
                    _FULL,
                    batch_id,
                    values=bucket_names,
                )
            ]
        )

    def aligned_tasks(self, *inputs: DataFrame) -> int | None:
        """Return the task count for merging ``inputs`` into the table, or None if both are small.

        The count is a multiple of the bucket count, so each hash partition on the key maps to a single bucket.
        """
        snapshot, num_buckets = self._with_buckets()
        num_tasks = estimate_task_count(snapshot, *inputs)
        return (
            num_tasks
            and -(-_MERGE_GROWTH_FACTOR * num_tasks // num_buckets) * num_buckets
        )

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        batch_id: int | str,
        is_aligned: bool = False,
    ) -> None:
        """Replace all rows matching ``keys`` with ``rows``, unless ``batch_id`` is already committed.

        ``keys`` should be materialized and must include every key in ``rows``. Keys without new rows are deleted. Set
        ``is_aligned`` to skip a shuffle when ``rows`` is already partitioned by key into ``aligned_tasks`` partitions.
        """
        if self.last_batch() is None:
            self.replace(rows, batch_id)
        elif not self.has_batch(batch_id):
            snapshot, num_buckets = self._with_buckets()
            affected_buckets = self._touched(keys, num_buckets)
            target_buckets = estimate_bucket_count(snapshot)
            unmatched_rows = snapshot.join(keys, self.key, "left_anti")
            if target_buckets > 2 * num_buckets:
                self.replace(
                    rows.unionByName(unmatched_rows.drop(self.column)),
                    batch_id,
                    target_buckets,
                )
            else:
                retained_rows = unmatched_rows.filter(
                    col(self.column).isin(affected_buckets)
                ).drop(self.column)
                if is_aligned:
                    bucketed_rows = rows.withColumn(
                        self.column, self._bucket(num_buckets)
                    )
                    merged_rows = bucketed_rows.unionByName(
                        self._in_buckets(retained_rows, num_buckets)
                    )
                else:
                    merged_rows = self._in_buckets(
                        rows.unionByName(retained_rows), num_buckets
                    )
                self._commit(merged_rows, _PART, batch_id, values=affected_buckets)

    def _with_buckets(self) -> tuple[DataFrame, int]:
        """Return the latest data for all buckets, and the bucket count. Scans commits newest first until all are found."""
        latest_folders = {}
        for commit in reversed(self._current_commits()):
            for folder in filesystem.glob(self.spark, commit.path, f"{self.column}=*"):
                latest_folders.setdefault(folder.rpartition("=")[2], folder)
                if folder.endswith(f"-of-{len(latest_folders)}"):
                    return self._read_folders(list(latest_folders.values())), len(
                        latest_folders
                    )
        raise InputError(f"No whole table lies at {self.path}.")

    def _bucket(self, num_buckets: int) -> Column:
        return concat(
            pmod(F.hash(self.key), lit(num_buckets)), lit(f"-of-{num_buckets}")
        )

    def _touched(self, keys: DataFrame, num_buckets: int) -> list[str]:
        """Return the buckets that ``keys`` hash to. Always returns at least one, so every commit is readable."""
        return [
            row[0]
            for row in keys.select(self._bucket(num_buckets)).distinct().collect()
        ] or [f"0-of-{num_buckets}"]

    def _in_buckets(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        return rows.withColumn(self.column, self._bucket(num_buckets)).hint(
            "rebalance", self.column
        )

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        return super()._load(commits).drop(self.column)


def change_kind(
    previous: Column, merged: Column, batch_id: int | str
) -> dict[str, Column]:
    """Return the change-tracking columns: the last batch to process a row, and the kind of change it made."""
    kind = (
        when(previous.isNull(), "inserted")
        .when(previous.eqNullSafe(merged), UNCHANGED)
        .otherwise("updated")
    )
    return {"change_kind": kind, "batch_id": lit(str(batch_id))}


def change_kind_as_of(batch_id: int | str) -> Column:
    """Return a stored row's ``change_kind`` as of the latest batch. Rows written by earlier batches count as unchanged."""
    return (
        when(col("batch_id") == str(batch_id), col("change_kind"))
        .otherwise(UNCHANGED)
        .alias("change_kind")
    )
