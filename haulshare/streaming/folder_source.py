"""A streaming source that lists the files in a directory tree, regardless of format.

Spark's built-in file source skips empty files and names starting with ``_`` or ``.``, and does not detect replaced or
deleted files. This source emits a batch whenever anything in the tree changes. Each batch is a full listing, built in
parallel, with no file contents; a job compares it with the files it has already loaded.

The offset is a digest of all paths, sizes and modification times, so the checkpointed offset stays a few bytes
regardless of file count, and a trigger with no changes starts no Spark job. A replayed batch lists the current tree.
"""

import hashlib
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from haulshare import filesystem
from haulshare.errors import InputError
from haulshare.session import register_module_by_value
from haulshare.sources import loose_files
from haulshare.sources.loose_files import (
    ENTRY_SCHEMA,
    Entry,
    iter_entry_batches,
    iter_folder_entries,
)

register_module_by_value(__name__)

_LISTING_THREADS = 16
_DIGEST_BYTES = 16


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream where each batch lists all files under ``folder``, with the ``loose_files.list_files`` schema."""
    if not filesystem.exists(spark, folder):
        raise InputError(f"The folder to watch is absent: nothing lies at {folder}.")
    root = loose_files.resolve_root(spark, folder)
    spark.dataSource.register(FolderListingSource)
    reader = spark.readStream.format(FolderListingSource.name())
    listings = reader.options(
        root=root, tasks=spark.sparkContext.defaultParallelism
    ).load()
    return listings.withColumn("file_path", loose_files.relative_path(root))


class FolderListingSource(DataSource):
    """Data source for ``watch_files``. Options are ``root`` (a fully qualified path) and ``tasks`` (parallelism)."""

    @classmethod
    def name(cls) -> str:
        return "haulshare_folder"

    def schema(self) -> StructType:
        return from_arrow_schema(ENTRY_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["root"], int(self.options["tasks"]))


@dataclass
class _ListingPartition(InputPartition):
    """The directories assigned to one task: ``folders`` are listed non-recursively and ``trees`` recursively."""

    folders: list[str]
    trees: list[str]

    def files(self) -> Iterator[Entry]:
        stack = [(folder, False) for folder in self.folders] + [
            (tree, True) for tree in self.trees
        ]
        while stack:
            folder, recursive = stack.pop()
            for entry in iter_folder_entries(folder):
                if entry.size_bytes is not None:
                    yield entry
                elif recursive:
                    stack.append((entry.location, True))

    def digest(self) -> int:
        """Sum the file metadata hashes, so the result is independent of file order and partitioning."""
        hashes = (
            hashlib.blake2b(repr(entry).encode(), digest_size=_DIGEST_BYTES)
            for entry in self.files()
        )
        return sum(int.from_bytes(file_hash.digest()) for file_hash in hashes)


@dataclass
class _ListingReader(DataSourceStreamReader):
    root: str
    tasks: int

    def initialOffset(self) -> dict:
        return {"digest": ""}

    def latestOffset(self) -> dict:
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            return {
                "digest": hex(
                    sum(
                        pool.map(
                            _ListingPartition.digest, self._shares(_LISTING_THREADS)
                        )
                    )
                )
            }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._shares(self.tasks)

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        return iter_entry_batches(partition.files())

    def _shares(self, count: int) -> list[_ListingPartition]:
        """Plan up to ``count`` partitions, expanding folders breadth-first until each has a subtree or none remain."""
        expanded, subtrees = [], deque([self.root])
        while 0 < len(subtrees) < count:
            expanded.append(subtrees.popleft())
            subtrees.extend(
                entry.location
                for entry in iter_folder_entries(expanded[-1])
                if entry.size_bytes is None
            )
        count = min(count, max(len(expanded), len(subtrees)))
        return [
            _ListingPartition(expanded[i::count], list(subtrees)[i::count])
            for i in range(count)
        ]
