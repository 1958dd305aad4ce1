"""Document fingerprinting with closed syncmers, implemented as built-in Spark column expressions.

A k-mer is a sequence of ``k`` tokens. It is a closed syncmer if its minimum-hash s-mer (a sequence of ``s`` tokens) is
its first or last. Selection depends only on the k-mer, so a passage has the same anchors regardless of context, and any
passage of ``2 * k - s - 1`` tokens has at least one. About ``2 / (k - s + 1)`` of all k-mers are selected. See Edgar,
"Syncmers are more sensitive than minimizers for selecting conserved k-mers in biological sequences" (PeerJ, 2021).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from haulshare.llm.rows import WORD_PATTERN, text_or_empty

CHARACTER = r"(?s)."
# Thai, Lao, Tibetan, Burmese, Khmer, kana and ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF"
# Matches a word, a chunk of an overlong word, or a single character from those scripts.
ANY_SCRIPT = rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]{{1,24}}+|[^\x20\x09-\x0D]"
KMER_TOKENS = 5
INNER_TOKENS = 2

_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def with_fingerprint(
    docs: DataFrame,
    k: int = KMER_TOKENS,
    s: int = INNER_TOKENS,
    *,
    token: str = WORD_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add ``anchors``, the ``fingerprint`` of each full text, without a shuffle. Equal texts get equal anchors."""
    return docs.withColumn(
        "anchors", fingerprint(text_or_empty(text_col), k, s, token=token)
    )


def fingerprint(
    text: Column,
    k: int = KMER_TOKENS,
    s: int = INNER_TOKENS,
    *,
    token: str = WORD_PATTERN,
    margins: bool = False,
) -> Column:
    """Return a text's closed syncmers as a struct of two arrays: zero-based token ``positions`` and ``hashes``.

    An interior s-mer that ties with the first or last does not disqualify a k-mer. A text too short to have a syncmer
    gets a single anchor for the whole text. A text that is null or has no tokens gets no anchors.

    Args:
        token: the regular expression that matches a token. ``ANY_SCRIPT`` also handles scripts without spaces.
        margins: pad both ends of the text with ``k - 1`` blank tokens, which count toward positions. Padding s-mers
            have the minimum hash, so the first and last few tokens become anchors, and even a two-word text shares an
            anchor with its prefix.
    """
    if not 0 < s < k:
        raise ValueError(
            "The inner runs must be shorter than the k-mers, and not empty."
        )

    def hash_smers(tokens: Column) -> Column:
        return transform(
            _window_starts(tokens, s),
            lambda idx: xxhash64(*(tokens[_offset_index(idx, n)] for n in range(s))),
        )

    def hash_padded_smers(tokens: Column) -> Column:
        pad_tokens = array_repeat(lit(" "), s - 1)
        pad_hashes = array_repeat(lit(-(2**63)), k - s)
        hashes = concat(
            pad_hashes,
            _evaluate_once(concat(pad_tokens, tokens, pad_tokens), hash_smers),
            pad_hashes,
        )
        return when(size(tokens) > 0, hashes).otherwise(array().cast("array<bigint>"))

    def fingerprint_tokens(tokens: Column) -> Column:
        return _evaluate_once(
            hash_padded_smers(tokens) if margins else hash_smers(tokens),
            lambda hashes: select_syncmers(tokens, hashes),
        )

    def select_syncmers(tokens: Column, smer_hashes: Column) -> Column:
        def is_closed(idx: Column) -> Column:
            first, *middle, last = (
                smer_hashes[_offset_index(idx, n)] for n in range(k - s + 1)
            )
            return (
                least(first, last) <= least(*middle, lit(2**63 - 1))
                if middle
                else lit(True)
            )

        def hash_kmer(idx: Column) -> Column:
            return xxhash64(
                *(
                    smer_hashes[_offset_index(idx, n)]
                    for n in [*range(0, k - s, s), k - s]
                )
            )

        def build_anchors(positions: Column) -> Column:
            count = least(size(tokens), lit(1))
            fallback = _anchors_struct(
                array_repeat(lit(0), count), array_repeat(xxhash64(tokens), count)
            )
            return when(
                size(positions) > 0,
                _anchors_struct(positions, transform(positions, hash_kmer)),
            ).otherwise(fallback)

        return _evaluate_once(
            F.filter(_window_starts(smer_hashes, k - s + 1), is_closed), build_anchors
        )

    return _evaluate_once(
        regexp_extract_all(coalesce(text, lit("")), lit(token), 0), fingerprint_tokens
    )


def likeness(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets, from 0 to 1. Two empty fingerprints score 1."""
    num_shared = size(array_intersect(one["hashes"], other["hashes"]))
    return coalesce(
        try_divide(num_shared, size(array_union(one["hashes"], other["hashes"]))),
        lit(1.0),
    )


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes, in anchor order."""
    return array_join(transform(anchors["hashes"], F.hex), " ")


def shared_passages(one: Column, other: Column, k: int = KMER_TOKENS) -> Column:
    """Return matching passages as an array of ``start``, ``other_start`` and ``length`` in tokens, sorted by ``start``.

    Anchors are matched on the upper 32 bits of their hash, and every occurrence of a shared anchor is paired: the n-th
    in one text with the n-th in the other, counting from both the start and the end. Extra occurrences pair with the
    last one reached on the other side. Occurrences next to a unique anchor are also paired at that anchor's offset, so
    a passage containing a unique anchor is found in full. Avoiding a cross product of occurrences keeps the cost at
    O(n log n) in the number of anchors, but a passage with only repeated anchors may be returned as fragments matched
    to other occurrences.

    A passage is a chain of two or more pairs with the same token offset and overlapping or adjacent k-mers. It also
    bridges consecutive pairs of unique anchors that have the same offset, so it may span substitutions but ends at
    insertions or deletions.
    """

    def chain_matches(points: Column) -> Column:
        def build_passage(first: Column, last: Column) -> Column:
            start = first.bitwiseAND(_POSITION_MASK)
            fields = {
                "start": start,
                "other_start": start + shiftright(first, 32),
                "length": last - first + k,
            }
            return when(
                last > first,
                struct(
                    *(value.cast("int").alias(name) for name, value in fields.items())
                ),
            )

        def split_passages(bounds: Column) -> Column:
            return transform(
                _window_starts(bounds, 2),
                lambda n: build_passage(points[bounds[n]], points[bounds[n + 1] - 1]),
            )

        def is_boundary(idx: Column) -> Column:
            return coalesce(get(points, idx) > get(points, idx - 1) + k, lit(True))

        return sort_array(
            array_compact(
                _evaluate_once(
                    F.filter(_window_starts(points, 0), is_boundary), split_passages
                )
            )
        )

    return _evaluate_once(
        _evaluate_once(
            one,
            lambda one: _evaluate_once(
                other, lambda other: _passage_match_points(one, other, k)
            ),
        ),
        chain_matches,
    )


def _passage_match_points(one: Column, other: Column, k: int) -> Column:
    """Return sorted match points, packed as offset and position. Neighbors in a passage are at most ``k`` apart."""

    def to_match_point(pair: Column) -> Column:
        idx, other_idx = _unpack_index_pair(pair)
        start = one["positions"][idx].cast("bigint")
        return shiftleft(other["positions"][other_idx] - start, 32) + start

    def expand_unique_pairs(unique_pairs: Column) -> Column:
        def extend_match(pair: Column, n: Column) -> Column:
            idx, other_idx = _unpack_index_pair(pair)
            first = coalesce(
                _unpack_index_pair(get(unique_pairs, n - 1))[0] + 1, lit(0)
            )
            last = (
                coalesce(
                    _unpack_index_pair(get(unique_pairs, n + 1))[0], size(one["hashes"])
                )
                - 1
            )
            steps = sequence(first - idx, last - idx)
            matching_steps = F.filter(
                steps,
                lambda step: one["hashes"][idx + step]
                == get(other["hashes"], other_idx + step),
            )
            return when(
                last > first,
                transform(
                    matching_steps,
                    lambda step: to_match_point(
                        _pack_index_pair(idx + step, other_idx + step)
                    ),
                ),
            )

        def fill_gap(pair: Column, n: Column) -> Column:
            first = to_match_point(pair)
            last = to_match_point(get(unique_pairs, n + 1))
            return when(
                (last - first).between(k + 1, _POSITION_MASK),
                sequence(first, last, lit(k)),
            )

        return flatten(
            array_compact(
                concat(
                    transform(unique_pairs, extend_match),
                    transform(unique_pairs, fill_gap),
                )
            )
        )

    def build_match_points(anchor_pairs: Column) -> Column:
        unique_pairs = sort_array(
            flatten(F.filter(anchor_pairs, lambda pairs: size(pairs) == 1))
        )
        return sort_array(
            concat(
                transform(flatten(anchor_pairs), to_match_point),
                _evaluate_once(unique_pairs, expand_unique_pairs),
            )
        )

    return _evaluate_once(_pairs_by_anchor(one, other), build_match_points)


def _pack_index_pair(idx: Column, other_idx: Column) -> Column:
    """Pack a pair of indexes, one per fingerprint, into a bigint."""
    return shiftleft(idx.cast("bigint"), _POSITION_BITS) + other_idx


def _unpack_index_pair(pair: Column) -> tuple[Column, Column]:
    return shiftright(pair, _POSITION_BITS).cast("int"), pair.bitwiseAND(
        _POSITION_MASK
    ).cast("int")


def _pairs_by_anchor(one: Column, other: Column) -> Column:
    """Return an array of index pairs per shared anchor. Only an anchor unique on both sides has a single pair."""

    def pack_anchors(anchors: Column, side: int) -> Column:
        side_bit = side << _POSITION_BITS
        return transform(
            anchors["hashes"],
            lambda value, idx: value.bitwiseAND(-1 << 32) + side_bit + idx,
        )

    def match_anchors(merged: Column) -> Column:
        def get_hash_and_side(idx: Column) -> Column:
            return shiftright(get(merged, idx), _POSITION_BITS)

        def make_pair(idx: Column, other_idx: Column) -> Column:
            return _pack_index_pair(
                merged[idx].bitwiseAND(_POSITION_MASK),
                merged[other_idx].bitwiseAND(_POSITION_MASK),
            )

        def pair_occurrences(start: Column, middle: Column, end: Column) -> Column:
            def pair_nth(n: Column) -> Column:
                from_start = make_pair(
                    least(start + n, middle - 1), least(middle + n, end - 1)
                )
                return array(
                    from_start,
                    make_pair(
                        greatest(middle - 1 - n, start), greatest(end - 1 - n, middle)
                    ),
                )

            ranks = sequence(lit(0), greatest(middle - start, end - middle) - 1)
            repeated_pairs = flatten(transform(ranks, pair_nth))
            return when(end - start == 2, array(make_pair(start, middle))).otherwise(
                repeated_pairs
            )

        def pair_groups(bounds: Column) -> Column:
            def is_shared(n: Column) -> Column:
                return (
                    get_hash_and_side(bounds[n]).bitwiseXOR(
                        get_hash_and_side(bounds[n + 1])
                    )
                    == 1
                )

            shared = F.filter(_window_starts(bounds, 3), is_shared)
            return transform(
                shared,
                lambda n: pair_occurrences(bounds[n], bounds[n + 1], bounds[n + 2]),
            )

        group_bounds = F.filter(
            _window_starts(merged, 0),
            lambda idx: ~get_hash_and_side(idx).eqNullSafe(get_hash_and_side(idx - 1)),
        )
        return _evaluate_once(group_bounds, pair_groups)

    return _evaluate_once(
        sort_array(concat(pack_anchors(one, 0), pack_anchors(other, 1))), match_anchors
    )


def _anchors_struct(positions: Column, hashes: Column) -> Column:
    return struct(positions.alias("positions"), hashes.alias("hashes"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def _window_starts(values: Column, length: int) -> Column:
    """Return the start index of every sliding window of ``length`` elements."""
    last = size(values) - length
    return when(last >= 0, sequence(lit(0), last)).otherwise(array().cast("array<int>"))


def _offset_index(index: Column, offset: int) -> Column:
    return index + offset if offset else index
