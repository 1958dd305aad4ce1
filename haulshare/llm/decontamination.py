"""Detect documents that contain benchmark items, either verbatim or paraphrased.

A latent semantic search retrieves candidate items for each passage of a document, and an exact search adds every
position with a long quotation of an item or a match for its answer. A long contiguous quotation is a leak by itself.
Other candidates are verified with the longest common subsequence (LCS) of the item's terms and the surrounding terms: it
must cover most of the item, or a substantial part if the item's answer appears nearby. Search and verification run
within each partition, so neither shuffles any text.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from haulshare.llm.batches import broadcast_if_fits, apply_text_udf, sanitize_text
from haulshare.llm.latent_index import (
    PASSAGE_TERMS,
    PROBES,
    CorpusStats,
    LatentIndex,
    Terms,
    build_index,
    compute_corpus_stats,
)
from haulshare.llm.phrase_index import PhraseIndex
from haulshare.llm.rows import KeyedRows, column, unique_column_name, settle
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

# Items this short match in order by chance, so they must be contiguous. Each extra term allows two intervening terms.
_EXACT_MATCH_TERMS = 4


class LeakThresholds(NamedTuple):
    """Thresholds for classifying a benchmark item as leaked.

    Attributes:
        cosine_share: the minimum cosine similarity for a candidate, as a fraction of a verbatim copy's similarity.
        overlap: the fraction of the item's terms that must occur in order. The number of intervening terms allowed
            grows with the item's length, from none at four terms up to the length of the item.
        overlap_with_answer: the fraction required when the answer is also present.
        quoted_terms: a contiguous match of this many terms is a leak, regardless of the item's length.
        min_terms: the minimum number of terms in order, unless the item matches in full, including any given answer. A
            single term without an answer is ordinary vocabulary and never counts as a leak.
        closing_terms: the number of trailing terms used as the answer for an item that has none.
        probes: the number of item clusters searched per passage. Higher values slightly improve recall but take longer.
    """

    cosine_share: float = 0.4
    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    quoted_terms: int = 13
    min_terms: int = 8
    closing_terms: int = 5
    probes: int = PROBES


class _BenchmarkIndex(NamedTuple):
    ids: list
    items: Terms
    answers: list[np.ndarray]
    is_answered: np.ndarray
    index: LatentIndex
    quotation_index: PhraseIndex
    answer_index: PhraseIndex


def with_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    *,
    rank: int = 128,
    sample_passages: int | None = None,
    pass_bytes: int = 1 << 20,
    broadcast_bytes: int = 128 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
    leaks_col: str = "leaks",
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, ``overlap``, ``cosine`` and ``has_answer`` of each item found, sorted by ID.

    Case and punctuation are ignored. Every passage of every text is searched, and term frequencies are computed over
    all of them. Null or empty text has no leaks, and an empty benchmark produces none. Duplicate documents get
    identical results, items are deduplicated, and items without text are ignored. ``cosine`` is 0 for leaks found
    only by the exact search.

    Args:
        benchmark: a DataFrame with ``item_id``, ``text`` and an optional answer column named by ``answer_col``.
        rank: the number of dimensions of the latent space.
        sample_passages: fit the SVD on roughly this many corpus passages, which saves a pass. Defaults to all passages.
        pass_bytes: the approximate limit on benchmark text collected and indexed at a time. A larger benchmark takes
            several passes over the corpus, whose results are joined by ID.
        broadcast_bytes: the maximum size of a broadcast index. A larger index is split in two and rebuilt, down to a
            single item if necessary, and each part gets its own pass.
    """
    answer = sanitize_text(answer_col) if answer_col else lit("")
    items = benchmark.select(
        "item_id", sanitize_text("text").alias("text"), answer.alias("answer")
    ).distinct()
    item_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer") + 16)).first()[0]
        or 0
    )
    pass_count = item_bytes // pass_bytes + 1
    corpus_stats = compute_corpus_stats(
        docs.select(sanitize_text(text_col).alias("text")), sample_passages
    )
    leak_fields = {
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "has_answer": pa.bool_(),
    }
    result_type = pa.list_(
        pa.struct(
            {"item_id": to_arrow_type(items.schema["item_id"].dataType), **leak_fields}
        )
    )

    def iter_search_exprs() -> Iterator[Column]:
        for pass_index in range(pass_count):
            shard = _get_searchable_items(
                items.where(
                    pmod(xxhash64(*items.columns), lit(pass_count)) == pass_index
                ).toArrow()
            )
            for index in _broadcast_indexes(
                shard, corpus_stats, rank, thresholds, broadcast_bytes
            ):
                yield apply_text_udf(
                    partial(_find_leaks, index, thresholds, result_type),
                    result_type,
                    text_col,
                )

    search_exprs = iter_search_exprs()
    first_exprs = list(islice(search_exprs, 2)) or [
        array().cast(from_arrow_type(result_type))
    ]
    if len(first_exprs) == 1:
        return docs.withColumn(leaks_col, sort_array(first_exprs[0]))
    keyed_docs = KeyedRows(docs, id_col, text_col)
    leaks_by_pass = (
        settle(keyed_docs.select(explode(leaks).alias("leak")))
        for leaks in chain(first_exprs, search_exprs)
    )
    leaks_df = reduce(DataFrame.union, leaks_by_pass)
    docs = keyed_docs.with_column(
        leaks_col, settle(leaks_df.groupBy("key").agg(sort_array(collect_list("leak"))))
    )
    return docs.withColumn(leaks_col, coalesce(column(leaks_col), array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop the rows in which ``with_benchmark_leaks`` finds a leak. Accepts the same options."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_benchmark_leaks(docs, benchmark, leaks_col=leaks_col, **options)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _get_searchable_items(items: pa.Table) -> pa.Table:
    """Return the items with at least two terms, or one term and an answer, in a deterministic order."""
    items = items.sort_by([(name, "ascending") for name in items.column_names])
    text_lengths, answer_lengths = (
        np.diff(Terms.of(items[name].combine_chunks()).first)
        for name in ("text", "answer")
    )
    return items.filter(text_lengths + (answer_lengths > 0) > 1)


def _broadcast_indexes(
    items: pa.Table,
    corpus_stats: CorpusStats,
    rank: int,
    thresholds: LeakThresholds,
    max_bytes: int,
) -> Iterator[Broadcast]:
    """Build and broadcast as few indexes as the size limit allows. Yields nothing if there are no items."""
    spark = corpus_stats.texts.sparkSession
    pending_shards = [items] if len(items) else []
    while pending_shards:
        shard = pending_shards.pop()
        limit = max_bytes if len(shard) > 1 else math.inf
        if index := broadcast_if_fits(
            spark, _index_benchmark(shard, corpus_stats, rank, thresholds), limit
        ):
            yield index
        else:
            pending_shards += [shard[len(shard) // 2 :], shard[: len(shard) // 2]]


def _index_benchmark(
    items: pa.Table, corpus_stats: CorpusStats, rank: int, thresholds: LeakThresholds
) -> _BenchmarkIndex:
    terms, answer_terms = (
        Terms.of(items[name].combine_chunks()) for name in ("text", "answer")
    )
    answers, quotations, answer_prefixes = [], [], []
    for item in range(len(items)):
        item_terms = terms.of_text(item)
        answer = answer_terms.of_text(item)
        answers.append(
            answer if len(answer) else item_terms[-thresholds.closing_terms :]
        )
        quotations.append((item, item_terms, thresholds.quoted_terms))
        # Look up answers by prefix to limit the number of distinct lengths searched. They are compared in full later.
        prefix = answers[item][: thresholds.quoted_terms]
        answer_prefixes.append((item, prefix, len(prefix)))
    indexes = (
        build_index(terms, corpus_stats, rank),
        PhraseIndex.of(quotations),
        PhraseIndex.of(answer_prefixes),
    )
    return _BenchmarkIndex(
        items["item_id"].to_pylist(),
        terms,
        answers,
        np.diff(answer_terms.first) > 0,
        *indexes,
    )


def _find_leaks(
    index: Broadcast,
    thresholds: LeakThresholds,
    result_type: pa.DataType,
    texts: pa.Array,
) -> pa.Array:
    benchmark: _BenchmarkIndex = index.value
    terms = Terms.of(texts)
    candidates = defaultdict(set)
    cosines = defaultdict(float)
    quoted_pairs = set()
    for row, item, start, cosine in benchmark.index.search(
        terms, thresholds.cosine_share, thresholds.probes
    ):
        candidates[row, item].update(
            _passage_window_starts(len(benchmark.items.of_text(item)), start)
        )
        cosines[row, item] = max(cosines[row, item], cosine)
    for item, positions in benchmark.quotation_index.search(terms):
        for row, start in _to_text_offsets(terms, positions):
            candidates[row, item].update(
                _passage_window_starts(len(benchmark.items.of_text(item)), start)
            )
            quoted_pairs.add((row, item))
    for item, positions in benchmark.answer_index.search(terms):
        item_terms = benchmark.items.of_text(item)
        radius = _max_answer_offset(len(item_terms))
        # An answer can be a common word, so first filter out positions with too few of the item's terms nearby.
        is_candidate = (
            _count_nearby_terms(terms.hashes, item_terms, positions, radius)
            / len(item_terms)
            >= thresholds.overlap_with_answer
        )
        for row, start in _to_text_offsets(terms, positions[is_candidate]):
            candidates[row, item].update(
                _window_starts(len(item_terms), start - radius, start + 1)
            )

    leaks = [[] for _ in range(len(texts))]
    for (row, item), window_starts in candidates.items():
        doc_terms = terms.of_text(row)
        item_terms = benchmark.items.of_text(item)
        answer = benchmark.answers[item]
        matches = []
        for start, lcs_length in _lcs_per_window(doc_terms, item_terms, window_starts):
            nearby_terms = doc_terms[
                start : start + _max_answer_offset(len(item_terms)) + len(answer)
            ]
            overlap = lcs_length / len(item_terms)
            has_answer = _contains_phrase(nearby_terms, answer)
            min_overlap = (
                thresholds.overlap_with_answer if has_answer else thresholds.overlap
            )
            is_full_match = lcs_length == len(item_terms) and (
                has_answer or not benchmark.is_answered[item]
            )
            if (
                is_full_match
                or (lcs_length >= thresholds.min_terms and overlap >= min_overlap)
                or (row, item) in quoted_pairs
            ):
                matches.append((overlap, has_answer))
        if matches:
            overlap, has_answer = max(matches)
            leaks[row].append(
                (benchmark.ids[item], overlap, round(cosines[row, item], 3), has_answer)
            )
    return pa.array(leaks, result_type)


def _contains_phrase(doc_terms: np.ndarray, phrase: np.ndarray) -> bool:
    return len(phrase) > 0 and phrase.tobytes() in doc_terms.tobytes()


def _to_text_offsets(terms: Terms, positions: np.ndarray) -> Iterator[tuple[int, int]]:
    rows = terms.rows_at(positions)
    return zip(rows.tolist(), (positions - terms.first[rows]).tolist(), strict=True)


def _count_nearby_terms(
    hashes: np.ndarray, item_terms: np.ndarray, positions: np.ndarray, radius: int
) -> np.ndarray:
    """Count the item's terms that occur within ``radius`` of each position, an upper bound on the LCS length there."""
    start = max(positions.min() - radius, 0)
    end = positions.max() + radius
    occurrences = (
        start + np.flatnonzero(hashes[start:end] == term) for term in item_terms
    )
    return sum(
        np.searchsorted(offsets, positions + radius)
        > np.searchsorted(offsets, positions - radius)
        for offsets in occurrences
    )


def _max_answer_offset(item_length: int) -> int:
    """Return the maximum offset, in terms, from the start of a window to the start of the answer."""
    return 2 * item_length + PASSAGE_TERMS


def _window_width(item_length: int) -> int:
    """Return the maximum number of document terms that a match for an item may span."""
    return item_length + min(item_length, 2 * max(item_length - _EXACT_MATCH_TERMS, 0))


def _window_step(item_length: int) -> int:
    return max((_window_width(item_length) - item_length) // 2, 1)


def _window_starts(item_length: int, start: int, end: int) -> range:
    """Return an item's window start offsets, from the last one at or before ``start`` up to ``end``."""
    step = _window_step(item_length)
    return range(max(start, 0) // step * step, end, step)


def _passage_window_starts(item_length: int, start: int) -> range:
    return _window_starts(
        item_length,
        start - _window_width(item_length) + _window_step(item_length),
        start + PASSAGE_TERMS,
    )


def _lcs_per_window(
    doc_terms: np.ndarray, item_terms: np.ndarray, window_starts: set[int]
) -> Iterator[tuple[int, int]]:
    """Yield each window's start offset and the length of its LCS with the item."""
    width = _window_width(len(item_terms))
    masks = build_term_masks(item_terms.tolist())
    region = enumerate(
        doc_terms[min(window_starts) : max(window_starts) + width].tolist(),
        min(window_starts),
    )
    matches = [(position, masks[term]) for position, term in region if term in masks]
    for start in window_starts:
        window_matches = matches[
            bisect_left(matches, (start,)) : bisect_left(matches, (start + width,))
        ]
        yield start, common_subsequence_length(
            len(item_terms), [mask for _, mask in window_matches]
        )


def build_term_masks(terms: Sequence) -> dict[object, int]:
    """Map each distinct term to a bitmask of the positions where it occurs."""
    masks = {}
    for position, term in enumerate(terms):
        masks[term] = masks.get(term, 0) | 1 << position
    return masks


def common_subsequence_length(length: int, masks: Iterable[int]) -> int:
    """Return the LCS length of a sequence of ``length`` terms and another, given as masks from ``build_term_masks``.

    One integer holds a whole row of the DP table. See Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
    """
    full_mask = row = (1 << length) - 1
    for mask in masks:
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return length - row.bit_count()
