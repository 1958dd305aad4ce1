"""Token alignment between two tokenizers on the same text, with co-occurrence counts for the aligned token ids.

Use this to transfer labels, masks or teacher model outputs between vocabularies. A text is split into groups at the
byte offsets where both an A token and a B token end, and every A token is linked to every B token in its group.

All texts in a batch are aligned with a vectorized two-pointer merge. A single state array holds each text's pointers
into its A and B tokens. Each step advances the pointer that is behind, emits a group where both tokens end at the same
offset, and drops finished texts from the state. Long texts are split into segments so they do not become stragglers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    split,
    split_part,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from haulshare.llm.batches import (
    to_list_array,
    expand_group_indices,
    limit_arrow_batch_size,
    chunk_slices,
    sanitize_text,
)
from haulshare.llm.rows import KeyedRows, unique_column_name, settle, with_struct_fields
from haulshare.llm.token_pairs import PairEncoder, TokenizerPair, Tokens
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

_PAIR_KEYS = ["a_id", "b_id"]
_LINK_TYPE = pa.struct({"a_id": pa.int32(), "b_id": pa.int32(), "n_links": pa.int64()})
_COUNT_FIELDS = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), pa.int64())
_ALIGNMENT_TYPE = pa.struct(
    _COUNT_FIELDS | {"groups": pa.string(), "links": pa.list_(_LINK_TYPE)}
)

_ALIGNMENT_BATCH_SIZE = 1 << 18
_SEGMENT_TOKENS = 64
_MAX_FORMATTED_GROUP_SIZE = 64
# The row index and a pair of token ids are packed into one integer, which leaves 23 bits for the row index.
_ID_BITS = 20
# Separator after a serialized id: before another id on the same side, the group's B ids, the next group, or the end.
_SEPARATORS = (",", "|", ";", "")


class AlignmentGroups(NamedTuple):
    """Groups linking A tokens ``[a_start, a_stop)`` to B tokens ``[b_start, b_stop)``. Stops are shared boundaries."""

    a_start: np.ndarray
    b_start: np.ndarray
    a_stop: np.ndarray
    b_stop: np.ndarray


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, *, text_col: str = "text"
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers and align the tokens, without a shuffle.

    Adds the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, the ids serialized in order as
    ``a1,a2|b1;a3|b2,b3``, which ``parse_groups`` converts to arrays; and ``links``, each distinct pair of ``a_id`` and
    ``b_id`` with its link count. Special token strings are treated as plain text.

    A text that is null, empty, or does not round-trip byte for byte through both tokenizers has no tokens: its counts
    are 0, and its groups and links are empty. Rows are aligned independently, so duplicate rows get identical results.
    """

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _Aligner(tokenizers)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    aligner.align(texts[chunk])
                    for chunk in chunk_slices(texts, _ALIGNMENT_BATCH_SIZE)
                ]
            )
            # The word cache is copied as it grows, and Arrow's allocator would otherwise retain every old copy.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(
        docs,
        arrow_udf(align, from_arrow_type(_ALIGNMENT_TYPE)).asNondeterministic()(
            sanitize_text(text_col)
        ),
    )


def parse_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with ``a_ids`` and ``b_ids``."""

    def parse_ids(group: Column, part_num: int, name: str) -> Column:
        return (
            split(split_part(group, lit("|"), lit(part_num)), ",")
            .cast("array<int>")
            .alias(name)
        )

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings,
        lambda group: struct(
            parse_ids(group, 1, "a_ids"), parse_ids(group, 2, "b_ids")
        ),
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each linked pair of ``a_id`` and ``b_id``, and flag top pairs as ``is_best``.

    ``is_best`` is true if no pair with the same A id occurs in more documents. The number of rows per A id is bounded
    by B's vocabulary size.
    """
    counts = (
        aligned.select(inline("links"))
        .groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("documents"))
    )
    return counts.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def with_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    *,
    max_broadcast_pairs: int = 1_000_000,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``n_best``, a text's number of ``is_best`` links, and ``count_sum``, the sum of its links' document counts.

    Both are 0 for a text without links, and pairs missing from ``counts`` contribute nothing. Each row is a separate
    document regardless of its id. ``aligned`` is read several times, so materialize it first.

    Args:
        max_broadcast_pairs: pairs with more than ``1 / max_broadcast_pairs`` of the total count are broadcast, so their
            number stays below this limit. The rest use a shuffle join with no hot keys. It does not affect the result.
    """
    keyed = KeyedRows(aligned, id_col, "links")
    counts = settle(counts)
    is_frequent = (
        col("documents")
        > (counts.agg(F.sum("documents")).first()[0] or 0) // max_broadcast_pairs
    )
    link_count = col("n_links")
    metrics = {
        "n_best": link_count * col("is_best").cast("int"),
        "count_sum": link_count * col("documents"),
    }
    sums = [F.sum(name).alias(name) for name in metrics]

    # In one pass, aggregate each text to a single row for all its frequent pairs, plus one row per remaining pair.
    rare_keys = {name: when(isnull("documents"), col(name)) for name in _PAIR_KEYS}
    joined = keyed.select(inline("links")).join(
        broadcast(counts.where(is_frequent)), _PAIR_KEYS, "left"
    )
    partials = (
        joined.withColumns(metrics | rare_keys)
        .groupBy("key", *_PAIR_KEYS)
        .agg(F.sum(link_count).alias("n_links"), *sums)
    )
    partials = settle(partials)
    rare_pairs = (
        partials.dropna(subset=_PAIR_KEYS)
        .join(counts.where(~is_frequent), _PAIR_KEYS)
        .withColumns(metrics)
    )
    totals = (
        partials.where("a_id IS NULL")
        .union(rare_pairs.select(*partials.columns))
        .groupBy("key")
        .agg(struct(*sums))
    )

    support_col = unique_column_name(aligned, "support")
    output_columns = {
        name: coalesce(col(support_col)[name], lit(0)) for name in metrics
    }
    return (
        keyed.with_column(support_col, totals.toDF("key", "support"))
        .withColumns(output_columns)
        .drop(support_col)
    )


def find_alignment_groups(a: Tokens, b: Tokens) -> AlignmentGroups:
    """Return the alignment groups of all texts, in token order."""
    a_bounds, b_bounds = _find_segment_starts(a, b)
    # State per segment: the current group's start in A and B, the next token in A and B, and the end of the A tokens.
    state = np.stack(
        [a_bounds[:-1], b_bounds[:-1], a_bounds[:-1], b_bounds[:-1], a_bounds[1:]]
    )
    emitted = [state[:4, :0]]
    while state.size:
        a_start, b_start, a_next, b_next, a_end = state
        end_diff = a.ends[a_next] - b.ends[b_next]
        a_next += end_diff <= 0
        b_next += end_diff >= 0
        at_boundary = np.flatnonzero(end_diff == 0)
        emitted.append(state[:4].take(at_boundary, axis=1))
        a_start[at_boundary], b_start[at_boundary] = (
            a_next[at_boundary],
            b_next[at_boundary],
        )
        state = state.compress(a_next < a_end, axis=1)
    groups = np.concatenate(emitted, axis=1)
    return AlignmentGroups(*groups.take(np.argsort(groups[0]), axis=1))


def _find_segment_starts(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return segment starts in A and B: each text's start, plus regularly sampled A token boundaries that B shares."""
    a_starts = np.concatenate([[0], a.ends])
    b_starts = np.concatenate([[0], b.ends])
    a_candidates = np.union1d(a.first, np.arange(0, len(a.ids), _SEGMENT_TOKENS))
    b_candidates = np.searchsorted(b_starts, a_starts[a_candidates])
    is_shared_boundary = b_starts[b_candidates] == a_starts[a_candidates]
    return a_candidates[is_shared_boundary], b_candidates[is_shared_boundary]


class _Aligner:
    """Per-task state reused across batches: the tokenizers and a lookup table of id strings with each separator."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self.encoder = PairEncoder(tokenizers)
        self.id_count = max(map(len, self.encoder.spellings))
        if self.id_count > 1 << _ID_BITS:
            raise ValueError(f"A vocabulary can have at most {1 << _ID_BITS} tokens.")
        id_strings = pa.array(np.arange(self.id_count)).cast(pa.string())
        self.entries = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, sep, "") for sep in _SEPARATORS]
        )

    def align(self, texts: pa.Array) -> pa.StructArray:
        a, b = self.encoder.encode(texts)
        groups = find_alignment_groups(a, b)
        group_offsets = np.searchsorted(groups.a_start, a.first)
        link_offsets = np.cumsum(
            np.append(
                0, (groups.a_stop - groups.a_start) * (groups.b_stop - groups.b_start)
            )
        )
        counts = [
            pa.array(np.diff(bounds))
            for bounds in (a.first, b.first, group_offsets, link_offsets[group_offsets])
        ]
        groups_and_links = self._listing(a, b, groups), _count_links_by_pair(
            a, b, groups
        )
        return pa.StructArray.from_arrays(
            [*counts, *groups_and_links], fields=_ALIGNMENT_TYPE
        )

    def _listing(self, a: Tokens, b: Tokens, groups: AlignmentGroups) -> pa.Array:
        side_sizes = np.column_stack(
            [groups.a_stop - groups.a_start, groups.b_stop - groups.b_start]
        ).ravel()
        is_b = np.repeat(np.arange(len(side_sizes)) % 2 == 1, side_sizes)
        entry_idx = np.empty(len(is_b), np.int32)
        bounds = a.first + b.first
        entry_idx[np.flatnonzero(~is_b)], entry_idx[np.flatnonzero(is_b)] = a.ids, b.ids
        entry_idx[groups.a_stop + groups.b_start - 1] += self.id_count
        entry_idx[groups.a_stop + groups.b_stop - 1] += 2 * self.id_count
        entry_idx[bounds[1:][np.diff(bounds) > 0] - 1] += self.id_count
        return pc.binary_join(
            pa.ListArray.from_arrays(
                bounds.astype(np.int32), self.entries.take(entry_idx)
            ),
            "",
        )


def _count_links_by_pair(a: Tokens, b: Tokens, groups: AlignmentGroups) -> pa.ListArray:
    """Return each text's distinct token id pairs with their link counts."""
    rows, _ = expand_group_indices(np.diff(a.first))
    a_keys = (rows << _ID_BITS | a.ids) << _ID_BITS
    a_sizes = groups.a_stop - groups.a_start
    b_sizes = groups.b_stop - groups.b_start
    is_small = a_sizes * b_sizes <= _MAX_FORMATTED_GROUP_SIZE
    a_idx, offsets = expand_group_indices(np.repeat(b_sizes * is_small, a_sizes))
    b_idx = np.repeat(groups.b_start, a_sizes)[a_idx] + offsets
    partial_counts = [np.unique(a_keys[a_idx] | b.ids[b_idx], return_counts=True)]

    # In a run of one repeated character, the tokenizers may never share a boundary. For such large groups, multiply
    # the per-id counts instead of enumerating every link.
    for a_start, b_start, a_stop, b_stop in zip(
        *(bounds[~is_small] for bounds in groups), strict=True
    ):
        a_distinct, a_counts = np.unique(a_keys[a_start:a_stop], return_counts=True)
        b_distinct, b_counts = np.unique(b.ids[b_start:b_stop], return_counts=True)
        partial_counts.append(
            (
                np.bitwise_or.outer(a_distinct, b_distinct).ravel(),
                np.outer(a_counts, b_counts).ravel(),
            )
        )
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys, counts = keys[order[key_starts]], np.add.reduceat(counts[order], key_starts)

    ids = [
        pa.array((keys >> shift & (1 << _ID_BITS) - 1).astype(np.int32))
        for shift in (_ID_BITS, 0)
    ]
    pairs = pa.StructArray.from_arrays([*ids, pa.array(counts)], fields=_LINK_TYPE)
    return to_list_array(keys >> 2 * _ID_BITS, pairs, len(a.first) - 1)
