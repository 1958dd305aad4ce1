"""Helpers for running NumPy code on a text column in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from haulshare.llm.rows import text_or_empty
from haulshare.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19
_SLICE_LENGTH = 1 << 14


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured.

    Text batches reach Spark's 64 MB default, and each task holds several copies of a batch off-heap. The setting must
    stay in place because Spark only reads it when an action runs.
    """
    if spark.conf.get(BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(BATCH_LIMIT_KEY, BATCH_BYTES)


def sanitize_text(text_col: str) -> Column:
    """Return the text column as non-null, valid UTF-8, as tasks expect."""
    return make_valid_utf8(text_or_empty(text_col))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``chunk_bytes`` bytes excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // chunk_bytes)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``chunk_slices`` to its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    text_col: str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of the text column and equal-length arrays of ``extra_cols``."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[chunk] for array in arrays))
                for chunk in chunk_slices(arrays[0])
            ]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()(
        sanitize_text(text_col), *extra_cols
    )


def broadcast_if_fits(
    spark: SparkSession, value: object, max_bytes: float
) -> Broadcast | None:
    """Broadcast ``value``, or return None if its serialized size exceeds ``max_bytes``.

    It is deserialized once per worker, not once per task. Classes from modules pickled by value are included.
    """
    content = cloudpickle.dumps(value)
    return (
        spark.sparkContext.broadcast(_PickledValue(content))
        if len(content) <= max_bytes
        else None
    )


class _PickledValue:
    """A wrapper around pickled bytes that unpickles directly to the original value."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)


def sum_batches(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum all batches of ``df`` into a fixed-shape array, which ``accumulate(total, batch)`` updates in place.

    Per-partition sums are split into slices and reduced on the executors, so the driver collects only one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, _SLICE_LENGTH):
            if (values := total.ravel()[start : start + _SLICE_LENGTH]).any():
                yield _serialize_slice(start, values)

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            start = batch["start"][0].as_py()
            total = sum(
                (np.frombuffer(values.as_buffer()) for values in batch["values"]), total
            )
        yield _serialize_slice(start, total)

    limit_arrow_batch_size(df.sparkSession)
    schema = "start bigint, values binary"
    partial_sums = df.coalesce(get_shuffle_partitions(df.sparkSession)).mapInArrow(
        sum_partition, schema
    )
    result = np.zeros(shape)
    for start, values in (
        partial_sums.groupBy("start").applyInArrow(sum_slices, schema).collect()
    ):
        result.ravel()[start : start + _SLICE_LENGTH] = np.frombuffer(values)
    return result


def _serialize_slice(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "values": [values.tobytes()]})


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of contiguous groups, return each element's group index and its offset within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return group_indices, np.arange(len(group_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def to_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list for each of ``row_count`` rows. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )
