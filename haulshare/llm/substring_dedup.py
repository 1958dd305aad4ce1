"""Word-level substring deduplication across a corpus, using iterative window doubling.

A window of words can only be repeated if every shorter window inside it is. The first level therefore compares all
short windows, and each later level doubles the window length and searches only the repeated runs from the previous
level. Iteration stops when the target length is reached or no candidates remain.

Windows are shuffled as hashes, packed into one row per text block and hash bucket. Early levels use short hashes,
since a collision there only retains an extra candidate; the last level compares 128 bits. Windows are deduplicated
within each block before the shuffle, so even a very common passage adds only one entry per block to its bucket. The
texts are shuffled once, into a bucketed table that every level and the final removal step join without reshuffling.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    octet_length,
    struct,
)

from haulshare.llm.batches import (
    to_list_array,
    expand_group_indices,
    chunk_batches,
    apply_text_udf,
    sanitize_text,
)
from haulshare.llm.rows import (
    KeyedRows,
    column,
    unique_column_name,
    settle,
    materialize_bucketed,
)
from haulshare.llm.words import Words, mix64, split_words, utf8_bytes
from haulshare.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PACKED_WINDOWS_SCHEMA = "bucket int, is_repeated boolean, windows binary"
_POSITION_DTYPE = np.dtype([("key", "<i8"), ("start", "<i4")])
_DEDUPED_TEXT_TYPE = pa.struct({"text": pa.string(), "n_words": pa.int64()})
_MAX_SPAN_END = 2**31 - 1
_BYTES_PER_WORD = 8
# The task count scales with the bucket count, so the input per task stays bounded as the corpus grows.
_BUCKETS_PER_TASK = 2


class _DedupLevel(NamedTuple):
    """Settings for one level: window length, next window length (equal at the last level) and bucket count."""

    length: int
    next_length: int
    buckets: int

    @property
    def is_last(self) -> bool:
        return self.length == self.next_length

    @property
    def hash_fields(self) -> dict[str, str]:
        return {"hash": "<u8", "check": "<u8"} if self.is_last else {"hash": "<u4"}

    @property
    def record(self) -> np.dtype:
        return np.dtype([*_POSITION_DTYPE.descr, *self.hash_fields.items()])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    first_window: int = 9,
    bucket_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and compared without
    normalization. Adds ``kept_text``, the remaining words with their original spacing; ``n_words``; ``n_removed``; and
    ``removed_spans``, the removed word index ranges (zero-based, end-exclusive).

    A null or empty text has no words and is returned unchanged. Each row is a separate document regardless of its id,
    so duplicate rows count as repeats. Each text is processed whole, using memory proportional to its length.

    Args:
        first_window: the initial window length. It should be long enough that chance repeats are rare.
        bucket_bytes: the bytes of text whose windows a task compares at a time. Neither argument affects the result. A
            block is at most one Arrow batch, so raise the session's ``batches.BATCH_LIMIT_KEY`` setting along with it.
    """
    if min(window, first_window) < 1:
        raise ValueError("A window holds at least one word.")
    keyed = KeyedRows(docs, id_col, text_col)
    bucketed = materialize_bucketed(keyed.rows, keyed.key)
    texts = bucketed.select(
        col(keyed.key).alias("key"), sanitize_text(text_col).alias("text")
    )
    spans_col = unique_column_name(docs, "spans")
    deduped_col = unique_column_name(docs, "cut")
    repeated = _find_repeated_spans(texts, window, first_window, bucket_bytes).toDF(
        keyed.key, spans_col
    )
    joined = bucketed.join(repeated.hint("shuffle_hash"), keyed.key, "left").drop(
        keyed.key
    )

    spans = coalesce(spans_col, array().cast(_SPANS_TYPE))
    deduped = col(deduped_col)
    output_columns = {
        "kept_text": coalesce(deduped["text"], column(text_col)),
        "n_words": deduped["n_words"],
        "n_removed": aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "removed_spans": spans,
    }
    joined = joined.withColumn(
        deduped_col, apply_text_udf(_remove_spans, _DEDUPED_TEXT_TYPE, text_col, spans)
    )
    return joined.withColumns(output_columns).drop(spans_col, deduped_col)


def _find_repeated_spans(
    texts: DataFrame, window: int, first_window: int, bucket_bytes: int
) -> DataFrame:
    """Return the ``key`` and ``spans`` of each text that contains repeated windows."""
    candidates = texts.withColumn(
        "spans", array(struct(lit(0), lit(_MAX_SPAN_END))).cast(_SPANS_TYPE)
    )
    length = min(first_window, window)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    while True:
        num_buckets = max(
            get_shuffle_partitions(texts.sparkSession), -(-text_bytes // bucket_bytes)
        )
        level = _DedupLevel(length, min(2 * length, window), num_buckets)
        runs = settle(
            _find_repeated_runs(
                candidates, level, block_bytes=max(bucket_bytes // 2, 1)
            )
        )
        if level.is_last or not (
            num_words := runs.select(inline("spans"))
            .agg(expr("sum(end - start)"))
            .first()[0]
        ):
            return runs
        candidates = texts.join(runs.hint("shuffle_hash"), "key")
        length = level.next_length
        text_bytes = min(text_bytes, _BYTES_PER_WORD * num_words)


def _find_repeated_runs(
    candidates: DataFrame, level: _DedupLevel, block_bytes: int
) -> DataFrame:
    """Find duplicate candidate windows in each hash bucket, then merge them into runs per document."""
    num_partitions = max(
        get_shuffle_partitions(candidates.sparkSession),
        level.buckets // _BUCKETS_PER_TASK,
    )
    return (
        candidates.mapInArrow(
            partial(_partition_windows, level, block_bytes), _PACKED_WINDOWS_SCHEMA
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda packed_rows: _find_bucket_duplicates(level, packed_rows),
            _PACKED_WINDOWS_SCHEMA,
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda packed_rows: _merge_runs(level, packed_rows),
            f"key bigint, spans {_SPANS_TYPE}",
        )
    )


def _partition_windows(
    level: _DedupLevel, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct windows by hash bucket, and the positions of duplicates within the block."""
    for block in chunk_batches(batches, block_bytes):
        words = split_words(block["text"])
        rows, starts, ends = _flatten_spans(block["spans"])
        span_idx, offsets = expand_group_indices(
            np.maximum(
                np.minimum(ends, words.counts()[rows]) - starts - level.length + 1, 0
            )
        )
        rows = rows[span_idx]
        starts = starts[span_idx] + offsets

        windows = np.empty(len(rows), level.record)
        windows["key"], windows["start"] = block["key"].to_numpy()[rows], starts
        hashes = []
        for seed, field in enumerate(level.hash_fields):
            hashes.append(
                _window_hashes(words, level.length, seed)[words.first[rows] + starts]
            )
            windows[field] = hashes[-1]

        is_repeated, is_first = _find_duplicates(hashes)
        yield _pack_records(
            windows.compress(is_first),
            (hashes[0][is_first] >> 32) % level.buckets,
            is_repeated=False,
        )
        yield _pack_by_document(windows.compress(is_repeated), level.buckets)


def _window_hashes(words: Words, length: int, seed: int) -> np.ndarray:
    """Hash each sliding window of ``length`` words by combining the hashes of its two halves."""
    hashes, covered = words.hashes(seed), 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] + covered) + hashes[step:]
        covered = covered + step
    return hashes


def _find_duplicates(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for entries that match another on all hashes, and for one representative per distinct entry."""
    order = np.lexsort(hashes) if len(hashes) > 1 else np.argsort(hashes[0])
    equals_next = np.logical_and.reduce(
        [np.diff(values[order]) == 0 for values in hashes]
    )
    is_first = np.ones(len(order), bool)
    is_first[order[1:][equals_next]] = False
    is_repeated = ~is_first
    is_repeated[order[:-1][equals_next]] = True
    return is_repeated, is_first


def _find_bucket_duplicates(level: _DedupLevel, packed_rows: pa.Table) -> pa.Table:
    windows = _unpack_records(
        packed_rows.filter(~pc.field("is_repeated")), level.record
    )
    is_repeated, _ = _find_duplicates(
        [np.ascontiguousarray(windows[field]) for field in level.hash_fields]
    )
    duplicates = pa.table(
        _pack_by_document(windows.compress(is_repeated), level.buckets)
    )
    return pa.concat_tables(
        [
            duplicates,
            packed_rows.filter(pc.field("is_repeated")).cast(duplicates.schema),
        ]
    )


def _merge_runs(level: _DedupLevel, packed_rows: pa.Table) -> pa.Table:
    """Merge each document's consecutive repeated windows into runs, keeping those long enough for the next level.

    At the last level, overlapping or adjacent runs are also merged.
    """
    positions = _unpack_records(packed_rows, _POSITION_DTYPE)
    keys, rows = np.unique(positions["key"], return_inverse=True)
    sorted_positions = np.sort(rows << 32 | positions["start"])
    is_gap = np.diff(sorted_positions) > (level.length if level.is_last else 1)
    starts = sorted_positions[np.r_[True, is_gap]]
    ends = sorted_positions[np.r_[is_gap, True]] + level.length
    long_enough = ends - starts >= level.next_length
    starts = starts[long_enough]
    ends = ends[long_enough]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.table(
        {"key": keys, "spans": to_list_array(starts >> 32, spans, len(keys))}
    ).take(np.unique(starts >> 32))


def _pack_by_document(windows: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    positions = windows[list(_POSITION_DTYPE.names)].astype(_POSITION_DTYPE)
    return _pack_records(
        positions,
        mix64(positions["key"].astype(np.uint64)) % num_buckets,
        is_repeated=True,
    )


def _pack_records(
    records: np.ndarray, buckets: np.ndarray, is_repeated: bool
) -> pa.RecordBatch:
    """Pack records into one row per bucket, byte-transposed so that keys and starts compress well in the shuffle."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int32)
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    offsets = np.flatnonzero(np.diff(buckets, prepend=-1))
    packed = pa.array(
        [
            record_bytes[start:end].T.tobytes()
            for start, end in pairwise([*offsets, len(order)])
        ],
        pa.binary(),
    )
    flags = np.full(len(offsets), is_repeated)
    return pa.record_batch(
        {"bucket": buckets[offsets], "is_repeated": flags, "windows": packed}
    )


def _unpack_records(packed_rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(packed.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for packed in packed_rows["windows"]
    ]
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), dtype)


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    rows, _ = expand_group_indices(pc.list_value_length(spans).to_numpy())
    starts, ends = spans.flatten().flatten()
    return rows, starts.to_numpy(), ends.to_numpy()


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Return each text minus its spans and their trailing whitespace (null if no spans), and its original word count."""
    words, (data, offsets) = split_words(texts), utf8_bytes(texts)
    deduped = [None] * len(texts)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            word_starts = np.append(
                words.starts[words.first[row] : words.first[row + 1]], offsets[row + 1]
            )
            bounds = [
                offsets[row],
                *(word_starts[idx] for span in row_spans for idx in span.values()),
                offsets[row + 1],
            ]
            deduped[row] = b"".join(
                data[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
    return pa.StructArray.from_arrays(
        [pa.array(deduped, pa.string()), pa.array(words.counts())],
        fields=list(_DEDUPED_TEXT_TYPE),
    )
