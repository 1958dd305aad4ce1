"""List and read a folder's files inside Spark tasks.

Spark's built-in scans skip empty files and names starting with ``_`` or ``.``, and fail on a single oversized file.
Tasks therefore access files through pyarrow, which supports local and mounted disks, HDFS, S3, GCS and Azure. They
only fetch bytes; an unreadable file is reported in the ``problem`` column instead of failing the job.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    substr,
    substring_index,
    transform,
    udf,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from haulshare import filesystem
from haulshare.errors import InputError
from haulshare.operators.frames import local_table
from haulshare.session import (
    get_conf_bytes,
    register_module_by_value,
    get_shuffle_partitions,
    stage,
)
from haulshare.sources import csv_text

register_module_by_value(__name__)

ENTRY_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)
FILE_CHANGED_ERROR = "the file changed while it was read"

_LOCATION_PATTERN = re.compile(r"(?s)(\w+):(?://([^/]*))?(/.*)")
# Hadoop URI schemes mapped to their pyarrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_ENTRIES_PER_BATCH = 10_000
_MAX_BLOCK_BYTES = 8 << 20
_LOOKAHEAD_BYTES = 1 << 16

_UNCLOSED_QUOTE_PATTERN = re.compile(csv_text.UNCLOSED_QUOTE_PATTERN.encode())
_FIRST_RECORD_PATTERN = re.compile(rf"{csv_text.RECORD_PATTERN}[\r\n]".encode())


class Entry(NamedTuple):
    """A file or folder in a listing. Folders have a trailing slash and no modification time or size."""

    location: str
    modified_at: datetime | None = None
    size_bytes: int | None = None


def list_files(
    spark: SparkSession, folder: str, skip_tables: bool = False
) -> DataFrame:
    """Recursively list files with their relative ``file_path``, ``location``, ``modified_at`` and ``size_bytes``.

    Folders at the same depth are listed in parallel. ``skip_tables`` excludes top-level ``*.parquet`` entries. If
    ``folder`` is a single file, its ``file_path`` is the file name.
    """
    root = resolve_root(spark, folder)
    if (size := filesystem.file_size(spark, folder)) is not None:
        entry = Entry(
            root[:-1],
            datetime.fromtimestamp(filesystem.modified_at(spark, folder) / 1000, UTC),
            size,
        )
        file_name = substring_index("location", "/", -1)
        return local_table(spark, [entry], from_arrow_schema(ENTRY_SCHEMA)).withColumn(
            "file_path", file_name
        )

    path = relative_path(root)
    path_filter = ~path.rlike(r"\A[^/]*\.parquet\z") if skip_tables else lit(True)
    folders = local_table(spark, [(root,)], "location string")
    folder_count = 1
    levels = []
    while folder_count:
        entries = _spread(folders, folder_count).mapInArrow(
            _list_folders, from_arrow_schema(ENTRY_SCHEMA)
        )
        levels.append(stage(entries.where(path_filter)))
        folders = levels[-1].where("size_bytes IS NULL").select("location")
        folder_count = folders.count()
    return (
        reduce(DataFrame.union, levels)
        .dropna(subset="size_bytes")
        .withColumn("file_path", path)
    )


def resolve_root(spark: SparkSession, folder: str) -> str:
    """Return the qualified path with a trailing slash. Raises ``InputError`` if tasks cannot open its filesystem."""
    root = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    try:
        resolve_filesystem(root)
    except (pa.ArrowException, OSError) as error:
        raise InputError(
            f"The loose files in {folder} are out of reach; pack them as source_files. {error}"
        ) from error
    return root


def relative_path(root: str) -> Column:
    """Return an entry's ``location`` relative to ``root``, a path returned by ``resolve_root``."""
    return substr("location", lit(len(root) + 1))


def with_content(ranges: DataFrame) -> DataFrame:
    """Read bytes ``block_start`` to ``block_end`` of ``location`` into ``content``, setting ``problem`` on failure.

    Skips ranges that already have a ``problem`` or exceed Spark's binary file size limit.
    """
    spark = ranges.sparkSession
    limit = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    ranges = _spread(ranges, get_shuffle_partitions(spark)).withColumn(
        "content", lit(None).cast("binary")
    )
    return ranges.mapInArrow(partial(_read_ranges, limit), ranges.schema)


def csv_blocks(files: DataFrame) -> DataFrame:
    """Read CSV files of any size as record-aligned blocks for ``csv_text.with_records``, without shuffling content.

    Blocks of a multi-block file also carry the file's ``headers`` and ``problem``, and their ``earlier_rows`` offset.
    """
    fits_one_block = col("size_bytes") <= _get_block_bytes(files.sparkSession)
    blocks = _as_single_blocks(files.where(fits_one_block)).withColumn(
        "earlier_rows", lit(0).cast("bigint")
    )
    if not files.where(~fits_one_block).isEmpty():
        blocks = blocks.unionByName(
            plan_csv_blocks(files.where(~fits_one_block)).drop("rows")
        )
    return with_content(blocks)


def plan_csv_blocks(files: DataFrame) -> DataFrame:
    """Split non-empty CSV files into record-aligned byte ranges for ``with_content``.

    Each block carries its file's ``headers`` and ``problem``, its row offset within the file (``earlier_rows``) and
    its data row count (``rows``). ``rows`` is null if the block was not read.
    """
    blocks = _split_at_record_boundaries(
        _as_single_blocks(files), _get_block_bytes(files.sparkSession)
    )
    return _with_file_context(blocks).select(*blocks.columns, "earlier_rows", "rows")


def _get_block_bytes(spark: SparkSession) -> int:
    return min(
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"), _MAX_BLOCK_BYTES
    )


def _as_single_blocks(files: DataFrame) -> DataFrame:
    range_columns = {
        "block_start": lit(0).cast("bigint"),
        "block_end": col("size_bytes"),
    }
    null_columns = {
        "headers": lit(None).cast("array<string>"),
        "problem": lit(None).cast("string"),
    }
    return files.withColumns(range_columns | null_columns)


def _split_at_record_boundaries(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split files at fixed intervals, then align each split to the next record using the preceding quote state."""
    starts = explode(
        sequence(lit(0).cast("bigint"), col("size_bytes") - 1, lit(block_bytes))
    )
    splits = _spread(
        files.withColumn("block_start", starts),
        get_shuffle_partitions(files.sparkSession),
    )
    probe_schema = "ends_if_outside boolean, ends_if_inside boolean, cut_if_outside bigint, cut_if_inside bigint"
    probe = udf(partial(_probe_split, block_bytes), probe_schema, useArrow=False)(
        "location", "block_start"
    )
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    probed_splits = csv_text.with_quote_states(
        splits.withColumn("probe", probe).select("*", "probe.*"), file_window
    )
    record_start = when(col("starts_if_outside"), col("cut_if_inside")).otherwise(
        col("cut_if_outside")
    )
    # An unclosed quote would turn the rest of the file into a single block, so such files are not read at all.
    ends_in_quotes = when(col("starts_if_outside"), col("ends_if_inside")).otherwise(
        col("ends_if_outside")
    )
    has_unclosed_quote = max_by(ends_in_quotes, "block_start").over(
        Window.partitionBy("file_path")
    )
    checked_splits = probed_splits.withColumn(
        "problem", when(has_unclosed_quote, f"the file {csv_text.UNCLOSED_QUOTE_ERROR}")
    )
    blocks = checked_splits.withColumn("block_start", record_start).dropna(
        subset="block_start"
    )
    ends = coalesce(lead("block_start").over(file_window), "size_bytes")
    return blocks.withColumn("block_end", ends).select(*files.columns)


def _with_file_context(blocks: DataFrame) -> DataFrame:
    max_field_count = array_max(
        transform("records", lambda record: F.size(csv_text.cells(record)))
    )
    block_stats = {"rows": array_size("records"), "widest": max_field_count}
    parsed_blocks = csv_text.with_records(with_content(blocks)).withColumns(block_stats)
    file_window = Window.partitionBy("file_path")
    headers = F.max("headers").over(file_window)
    field_count_error = when(
        F.max("widest").over(file_window) > F.size(headers),
        f"a record {csv_text.TOO_MANY_FIELDS_ERROR}",
    )
    return parsed_blocks.withColumns(
        {
            "headers": headers,
            "problem": coalesce(F.min("problem").over(file_window), field_count_error),
            "earlier_rows": F.sum("rows").over(file_window.orderBy("block_start"))
            - col("rows"),
        }
    )


def _spread(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition explicitly: the rows are small but expensive to process, so Spark would choose too few tasks."""
    return df.repartition(min(num_partitions, get_shuffle_partitions(df.sparkSession)))


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to a pyarrow filesystem and the path within it."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups("")
    arrow_fs, base_path = fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    )
    return arrow_fs, base_path.rstrip("/") + path


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch["location"].to_pylist())
    return iter_entry_batches(
        entry for folder in folders for entry in iter_folder_entries(folder)
    )


def iter_folder_entries(folder: str) -> Iterator[Entry]:
    """Yield a folder's direct children, or nothing if the folder no longer exists."""
    arrow_fs, path = resolve_filesystem(folder)
    for entry in arrow_fs.get_file_info(
        fs.FileSelector(path.rstrip("/"), allow_not_found=True)
    ):
        if entry.is_file:
            yield Entry(folder + entry.base_name, entry.mtime, entry.size)
        elif entry.type == fs.FileType.Directory:
            yield Entry(f"{folder}{entry.base_name}/")


def iter_entry_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    """Yield entries as Arrow record batches of bounded size."""
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), ENTRY_SCHEMA)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = resolve_filesystem(location)
    return arrow_fs.open_input_file(path)


def _read_ranges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one byte range per batch to bound task memory. Transient errors are left to Spark's task retries."""
    for batch in batches:
        for row in batch.to_pylist():
            length = row["block_end"] - row["block_start"]
            if row["problem"] is None and length > limit:
                row["problem"] = (
                    f"{length} bytes would have to be read at once, and the limit is {limit}"
                )
            elif row["problem"] is None:
                try:
                    with open_file(row["location"]) as file:
                        row["content"] = file.read_at(length, row["block_start"])
                        if file.size() != row["size_bytes"]:
                            row["problem"] = FILE_CHANGED_ERROR
                except (FileNotFoundError, PermissionError) as error:
                    row["problem"] = str(error)
            yield pa.RecordBatch.from_pylist([row], batch.schema)


def _probe_split(
    length: int, location: str, start: int
) -> tuple[bool, bool, int | None, int | None]:
    """For the lines that begin in a split: whether they end inside quotes, and where their first record begins, both
    if they start outside quotes and if they start inside."""
    try:
        with open_file(location) as file:
            line_start = _find_next_line_start(file, start)
            end = _find_next_line_start(file, start + length)
            lines = file.read_at(end - line_start, line_start)
    except (FileNotFoundError, PermissionError):
        return False, True, start, start
    if start == 0:
        lines = lines.removeprefix("\N{BYTE ORDER MARK}".encode())
    rest_of_record = _FIRST_RECORD_PATTERN.match(b'"' + lines)
    boundary_if_quoted = (
        line_start + rest_of_record.end() - 1 if rest_of_record else end
    )
    return (
        bool(_UNCLOSED_QUOTE_PATTERN.match(lines)),
        bool(_UNCLOSED_QUOTE_PATTERN.match(b'"' + lines)),
        line_start if line_start < end else None,
        boundary_if_quoted if boundary_if_quoted < end else None,
    )


def _find_next_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size if there is none."""
    if position == 0:
        return 0
    for start in range(position - 1, file.size(), _LOOKAHEAD_BYTES):
        if (newline_index := file.read_at(_LOOKAHEAD_BYTES, start).find(b"\n")) >= 0:
            return start + newline_index + 1
    return file.size()
