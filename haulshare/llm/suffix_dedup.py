"""Byte-level substring deduplication across a corpus, using merged Burrows-Wheeler transforms (BWTs).

Texts are split into segments such that equal windows fall in segments with the same anchor (see ``minimizers``). This
partitions the suffix array into buckets with no repeats between them, and segments with a unique anchor can be skipped.
A BWT is computed for each shard of a bucket. Downstream tasks receive only these BWTs and merge them (see ``bwt``); an
interval of the merged suffix order that shares a window-length prefix holds all occurrences of one string. Hashes are
used only to partition the segments, so the result is exact.

Group sizes stay bounded as the corpus grows. Identical segments are counted before the shuffle and added to a BWT once,
weighted by that count. If an anchor is still too frequent for one bucket, its segments are re-split on longer anchors.

Results are collected as signed ranges of window starts: +1 for every segment that may contain a repeat, and -1 for
ranges that prove unique or are deferred for re-splitting. Only a segment without duplicates can contain unique windows,
so no results have to be propagated back to duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from haulshare.llm import bwt, minimizers
from haulshare.llm.batches import (
    to_list_array,
    expand_group_indices,
    chunk_batches,
    limit_arrow_batch_size,
    apply_text_udf,
    sanitize_text,
)
from haulshare.llm.rows import (
    KeyedRows,
    unique_column_name,
    settle,
    materialize_bucketed,
)
from haulshare.llm.words import utf8_bytes
from haulshare.operators.joins import join_lookup
from haulshare.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

_SHARDS_PER_BUCKET = 4
_BUCKETS_PER_TASK = 32
_SEGMENT_DTYPE = np.dtype(
    [("key", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("copies", "<i8")]
)
_SEGMENTS_SCHEMA = (
    "key bigint, origin int, start int, windows int, anchor bigint, occurrences bigint"
)
_MARKER_SCHEMA = "start int, windows int, sign int"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_TYPE = pa.struct({"kept": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 200,
    *,
    anchor_bytes: int = 50,
    bucket_bytes: int = 1 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first and any that overlap. Adds ``n_bytes``; ``n_removed``;
    ``removed_spans``, the maximal contiguous ranges of removed UTF-8 bytes (end-exclusive); and ``kept_bytes``, the
    remaining content, which is binary because a range may end inside a character.

    A null text is treated as empty, and invalid UTF-8 is read as U+FFFD. Each row is a separate document regardless of
    its id, so duplicate rows count as repeats. Each text is processed whole, using memory proportional to its length.

    Args:
        anchor_bytes: the initial anchor length. It should be long enough that chance repeats are rare.
        bucket_bytes: the approximate number of suffixes merged at a time. Neither argument affects the result.
    """
    if min(window, anchor_bytes, bucket_bytes) < 1:
        raise ValueError("Windows, anchors and buckets hold at least one byte.")
    limit_arrow_batch_size(docs.sparkSession)
    keyed = KeyedRows(docs, id_col, text_col)
    content = sanitize_text(text_col).cast("binary")
    bucketed = materialize_bucketed(keyed.rows, keyed.key)
    input_columns = {
        "key": col(keyed.key),
        "start": lit(0),
        "text": content,
        "copies": lit(1).cast("bigint"),
    }
    strings = bucketed.select(
        *(value.alias(name) for name, value in input_columns.items())
    )

    marks_col = unique_column_name(docs, "marks")
    removal_col = unique_column_name(docs, "removal")
    marks = reduce(
        DataFrame.union,
        _repeated_window_deltas(
            strings, window, min(anchor_bytes, window), bucket_bytes
        ),
    )
    marks_by_doc = (
        marks.groupBy("key")
        .agg(collect_list(struct("start", "windows", "sign")))
        .toDF(keyed.key, marks_col)
    )
    joined = bucketed.join(marks_by_doc.hint("shuffle_hash"), keyed.key, "left")

    removal = col(removal_col)
    kept_bytes = coalesce(col(removal_col)["kept"], content)
    output_columns = {
        "n_bytes": length(content).cast("bigint"),
        "n_removed": (length(content) - length(kept_bytes)).cast("bigint"),
        "removed_spans": removal["spans"],
        "kept_bytes": kept_bytes,
    }
    joined = joined.withColumn(
        removal_col,
        apply_text_udf(
            partial(_remove_repeated_windows, window),
            _REMOVAL_TYPE,
            text_col,
            col(marks_col),
        ),
    )
    return joined.withColumns(output_columns).drop(keyed.key, marks_col, removal_col)


def _repeated_window_deltas(
    strings: DataFrame, window: int, anchor_bytes: int, bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield signed ranges that sum to 1 at the start of every repeated window and to 0 elsewhere."""

    def to_deltas(pieces: DataFrame, sign: int) -> DataFrame:
        return pieces.select("key", "start", "windows", lit(sign).alias("sign"))

    while True:
        candidates = settle(_find_candidate_pieces(strings, window, anchor_bytes))
        yield to_deltas(candidates.select("key", inline("pieces")), 1)
        segments = settle(_deduplicate_pieces(strings, candidates, window))
        hot_anchors = settle(
            segments.groupBy("anchor")
            .count()
            .filter(col("count") > max(bucket_bytes // window, 1))
        )
        if anchor_bytes == window or hot_anchors.isEmpty():
            yield _single_windows(segments, window, bucket_bytes)
            return
        segments = join_lookup(
            segments,
            hot_anchors,
            ["anchor"],
            "left",
            spread_by=["key", "start"],
            row_count="count",
        )
        yield _single_windows(segments.filter("count IS NULL"), window, bucket_bytes)
        strings = settle(segments.filter("count IS NOT NULL").drop("anchor", "count"))
        yield to_deltas(strings, -1)
        anchor_bytes = window - (window - anchor_bytes) // 4


def _find_candidate_pieces(
    strings: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Collect the segments with a repeated anchor into ``pieces`` for each string (``key`` and ``origin``)."""
    segments = settle(
        strings.mapInArrow(partial(_cut, window, anchor_bytes), _SEGMENTS_SCHEMA)
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), count("*").alias("count")
    )
    repeated_anchors = anchor_counts.filter("total > 1").drop("total")
    matched = join_lookup(
        segments,
        repeated_anchors,
        ["anchor"],
        spread_by=["key", "start"],
        row_count="count",
    )
    return matched.groupBy("key", "origin").agg(
        collect_list(struct("start", "windows", "anchor")).alias("pieces")
    )


def _deduplicate_pieces(
    strings: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return each distinct candidate's ``text``, its number of ``copies`` and the position of its first occurrence."""
    joined = strings.withColumnRenamed("start", "origin").join(
        candidates.hint("shuffle_hash"), ["key", "origin"]
    )
    text = substring(
        "text", col("start") - col("origin") + 1, col("windows") + (window - 1)
    )
    return (
        joined.select("key", "origin", "text", "copies", inline("pieces"))
        .groupBy("anchor", "windows", text.alias("text"))
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start")).alias("place"),
        )
        .select("anchor", "text", "place.*", "windows", "copies")
    )


def _single_windows(pieces: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Compute a BWT per shard, merge them per bucket, and return -1 deltas for windows that occur only once."""
    num_suffixes = pieces.agg(F.sum(col("windows") + window)).first()[0] or 0
    num_buckets = num_suffixes // bucket_bytes + 1
    num_partitions = max(
        min(num_buckets, get_shuffle_partitions(pieces.sparkSession)),
        num_buckets // _BUCKETS_PER_TASK,
    )
    partition_keys = {
        "bucket": pmod(xxhash64("anchor"), num_buckets),
        "shard": pmod(F.hash("key"), _SHARDS_PER_BUCKET),
    }
    return settle(
        pieces.withColumns(partition_keys)
        .select(*partition_keys, "text", *_SEGMENT_DTYPE.names)
        .repartition(num_partitions, *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(_transform_shard, "bucket bigint, symbols binary, pieces binary")
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _merge_bucket(window, shards),
            f"key bigint, {_MARKER_SCHEMA}",
        )
    )


def _cut(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in chunk_batches(batches):
        segments = minimizers.split_by_minimizer(block["text"], window, anchor_bytes)
        keys, origins, copies = (
            block[name].to_numpy()[segments.rows] for name in ("key", "start", "copies")
        )
        position_columns = {
            "key": keys,
            "origin": origins,
            "start": (origins + segments.starts).astype(np.int32),
        }
        anchor_columns = {
            "anchor": segments.anchors,
            "occurrences": copies * segments.occurrences,
        }
        yield pa.record_batch(
            position_columns
            | {"windows": segments.windows.astype(np.int32)}
            | anchor_columns
        )


def _transform_shard(shard: pa.Table) -> pa.Table:
    symbols, order = bwt.compute_bwt(shard["text"].combine_chunks())
    segments = np.rec.fromarrays(
        [shard[name].to_numpy()[order] for name in _SEGMENT_DTYPE.names], _SEGMENT_DTYPE
    )
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "symbols": [symbols.tobytes()],
            "pieces": [segments.tobytes()],
        }
    )


def _merge_bucket(window: int, bucket: pa.Table) -> pa.Table:
    """Merge a bucket's BWTs and return the runs of unique windows (singleton interval, no duplicate segment)."""
    shards = bwt.ShardedBWT(
        [np.frombuffer(symbols.as_buffer(), np.uint8) for symbols in bucket["symbols"]]
    )
    segments = np.frombuffer(b"".join(bucket["pieces"].to_pylist()), _SEGMENT_DTYPE)
    lengths, (segment_idx, offsets) = segments["windows"] + (
        window - 1
    ), expand_group_indices(segments["windows"])
    rows = shards.rows_by_position(lengths)[
        (np.cumsum(lengths) - lengths)[segment_idx] + offsets
    ]
    intervals = shards.merge(window).intervals(window)[rows]
    is_unique = np.bincount(intervals, segments["copies"][segment_idx])[intervals] == 1

    bounds = np.flatnonzero((offsets == 0) | (is_unique != np.roll(is_unique, 1)))
    run_starts = bounds[is_unique[bounds]]
    run_lengths = np.diff(bounds, append=len(offsets))[is_unique[bounds]]
    starts = segments["start"][segment_idx[run_starts]] + offsets[run_starts]
    runs = {
        "start": starts,
        "windows": run_lengths,
        "sign": np.full(len(run_starts), -1),
    }
    return pa.table(
        {"key": segments["key"][segment_idx[run_starts]]}
        | {name: values.astype(np.int32) for name, values in runs.items()}
    )


def _remove_repeated_windows(
    window: int, texts: pa.Array, marks: pa.ListArray
) -> pa.StructArray:
    """Return each text's bytes with repeated windows removed (null if it has no repeats), and the removed spans."""
    starts, ends = _covered_byte_ranges(window, marks)
    (data, offsets), rows = utf8_bytes(texts), starts >> 32
    bounds = np.column_stack([starts, ends]).astype(np.int32)
    spans = to_list_array(
        rows,
        pa.StructArray.from_arrays(
            [pa.array(values) for values in bounds.T], fields=_SPAN_TYPE
        ),
        len(texts),
    )
    kept_bytes = [None] * len(texts)
    span_offsets = spans.offsets.to_numpy()
    for row in np.unique(rows):
        parts = np.split(
            data[offsets[row] : offsets[row + 1]],
            bounds[span_offsets[row] : span_offsets[row + 1]].ravel(),
        )
        kept_bytes[row] = b"".join(parts[::2])
    return pa.StructArray.from_arrays(
        [pa.array(kept_bytes, pa.binary()), spans], fields=_REMOVAL_TYPE
    )


def _covered_byte_ranges(
    window: int, marks: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the contiguous covered byte ranges, with the row index in the upper 32 bits."""
    starts, windows, signs = (field.to_numpy() for field in marks.flatten().flatten())
    rows, _ = expand_group_indices(pc.list_value_length(marks).fill_null(0).to_numpy())
    positions = rows << 32 | starts
    bounds, inverse = np.unique(
        np.concatenate([positions, positions + windows]), return_inverse=True
    )
    repeated = np.flatnonzero(
        np.cumsum(np.bincount(inverse, np.concatenate([signs, -signs]))) > 0
    )
    range_starts = bounds[repeated]
    range_ends = bounds[repeated + 1] + (window - 1)
    gaps = np.flatnonzero(range_starts[1:] > range_ends[:-1])
    return np.concatenate([range_starts[:1], range_starts[gaps + 1]]), np.concatenate(
        [range_ends[gaps], range_ends[-1:]]
    )
