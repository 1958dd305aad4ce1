"""Build, merge and invert Burrows-Wheeler transforms (BWTs) of sharded string collections.

A BWT has one row per suffix, in sorted order, and stores the symbol preceding that suffix. Shards are merged by refining
their interleave, without re-sorting any suffix (Holt and McMillan, "Merging of multi-string BWTs with applications",
Bioinformatics, 2014). The pass that separates two adjacent rows gives the length of their longest common prefix, or LCP
(Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", SPIRE, 2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulshare.llm.words import utf8_bytes
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

# String terminator, which never matches any symbol. Bytes are encoded as their value plus one; UTF-8 has no byte 255.
END = 0
# Number of symbols that fit in one uint64.
_INITIAL_PREFIX_LENGTH = 8


class MergedSuffixes(NamedTuple):
    """The global row indices of all shards in sorted order, and each row's LCP length with the previous row."""

    interleave: np.ndarray
    common_prefixes: np.ndarray

    def intervals(self, prefix_length: int) -> np.ndarray:
        """Return an interval ID per row. Rows share an ID exactly when their first ``prefix_length`` symbols match."""
        interval_ids = np.empty_like(self.interleave)
        interval_ids[self.interleave] = np.cumsum(self.common_prefixes < prefix_length)
        return interval_ids


def compute_bwt(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of non-empty strings, and the order in which their terminators appear in its first rows."""
    data, offsets = utf8_bytes(strings)
    symbols = np.insert(data + 1, offsets[1:], END)
    suffix_array = _build_suffix_array(symbols)
    return symbols[suffix_array - 1], np.searchsorted(
        np.flatnonzero(symbols == END), suffix_array[: len(strings)]
    )


class ShardedBWT:
    """The BWTs of several shards, with rows and strings indexed consecutively across shards."""

    def __init__(self, transforms: Sequence[np.ndarray]) -> None:
        self.symbols = np.concatenate(transforms)
        shard_offsets = np.cumsum([0, *map(len, transforms[:-1])])
        # Rows of the suffixes starting one symbol later and one earlier: the inverse and forward last-to-first mappings.
        self.one_shorter = np.concatenate(
            [
                np.argsort(symbols, kind="stable") + offset
                for symbols, offset in zip(transforms, shard_offsets, strict=True)
            ]
        )
        self.one_longer = np.empty(len(self.symbols), np.int32)
        self.one_longer[self.one_shorter] = np.arange(len(self.symbols))
        self.heads = self.symbols.take(self.one_shorter)

    def merge(self, depth: int) -> MergedSuffixes:
        """Order all suffixes by their first ``depth`` symbols and compute LCP lengths, capped at ``depth``.

        Rows that match on all symbols compared so far form a block. Each pass prepends every row's symbol to its suffix
        and stable-sorts the rows by that symbol, extending the sorted prefix by one. Only a block that was split in the
        previous pass can split another, so a long repeat costs no more than a short one.
        """
        interleave, initial_lcp = self._first_interleave()
        common_prefixes = np.where(
            initial_lcp < min(_INITIAL_PREFIX_LENGTH, depth),
            initial_lcp,
            np.int32(depth),
        )
        # A block's ID is its first position in the interleave.
        block_ids = np.maximum.accumulate(
            np.arange(len(initial_lcp), dtype=np.int32)
            * (initial_lcp < _INITIAL_PREFIX_LENGTH)
        )
        block_by_row = np.empty_like(block_ids)
        block_by_row[interleave] = block_ids
        positions = np.flatnonzero(
            np.maximum(initial_lcp, np.roll(initial_lcp, -1))
            >= _INITIAL_PREFIX_LENGTH - 1
        )
        rows = interleave.take(positions)
        block_ids = block_ids.take(positions)

        for prefix_length in range(_INITIAL_PREFIX_LENGTH, depth):
            order = np.argsort(self.symbols.take(rows), kind="stable")
            rows = self.one_longer.take(rows).take(order)
            source_blocks = block_ids.take(order)
            block_ids = block_by_row.take(rows)
            boundaries = np.append(
                np.flatnonzero(_run_start_mask(block_ids)), len(rows)
            )
            split_blocks = np.flatnonzero(
                source_blocks.take(boundaries[:-1])
                != source_blocks.take(boundaries[1:] - 1)
            )
            if not len(split_blocks):
                break
            starts = boundaries[split_blocks]
            sizes = boundaries[split_blocks + 1] - boundaries[split_blocks]
            split_indices = _concat_ranges(starts, sizes)
            positions = _concat_ranges(block_ids.take(starts), sizes)
            rows = rows.take(split_indices)
            was_block_start = _run_start_mask(block_ids.take(split_indices))
            is_block_start = was_block_start | _run_start_mask(
                source_blocks.take(split_indices)
            )
            block_ids = np.maximum.accumulate(
                positions * is_block_start, dtype=np.int32
            )
            interleave[positions], block_by_row[rows] = rows, block_ids
            common_prefixes[positions.compress(is_block_start & ~was_block_start)] = (
                prefix_length
            )
        return MergedSuffixes(interleave, common_prefixes)

    def rows_by_position(self, lengths: np.ndarray) -> np.ndarray:
        """Return the suffix row for each byte, given the string ``lengths``. Traverses all strings backwards at once."""
        suffix_rows = np.empty(lengths.sum(), np.intp)
        rows = np.flatnonzero(self.heads == END)
        positions = np.cumsum(lengths)
        while len(rows):
            rows = self.one_longer[rows]
            positions = positions - 1
            suffix_rows[positions] = rows
            has_previous = self.symbols[rows] != END
            rows = rows[has_previous]
            positions = positions[has_previous]
        return suffix_rows

    def _first_interleave(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted by their initial prefix, and each prefix's LCP length with the previous one.

        Every shard is already in that order, so the stable sort only merges sorted runs.
        """
        prefixes = self.heads.astype(np.uint64)
        next_rows = self.one_shorter
        prefix_length = 1
        while prefix_length < _INITIAL_PREFIX_LENGTH:
            prefixes = prefixes << 8 * prefix_length | prefixes.take(next_rows) * (
                prefixes & 0xFF != END
            )
            next_rows = next_rows.take(next_rows)
            prefix_length = 2 * prefix_length
        interleave = np.argsort(prefixes, kind="stable")
        byte_planes = (
            prefixes.take(interleave)
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, _INITIAL_PREFIX_LENGTH)
            .T.copy()
        )
        lcp = np.zeros(len(interleave), np.uint8)
        prefix_matches = np.ones(len(interleave) - 1, bool)
        for symbols in byte_planes:
            prefix_matches &= (symbols[1:] == symbols[:-1]) & (symbols[1:] != END)
            lcp[1:] += prefix_matches
        return interleave, lcp


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting on an initial prefix, then breaking ties with prefix doubling."""
    size = len(symbols)
    prefix_length = _INITIAL_PREFIX_LENGTH
    keys = np.ndarray(
        size,
        ">u8",
        np.concatenate([symbols, np.zeros(prefix_length, np.uint8)]),
        strides=(1,),
    ).astype(np.uint64)
    suffix_array = np.arange(size)
    positions = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(positions):
        order = np.argsort(keys)
        tied = suffix_array[positions][order]
        is_block_start = _run_start_mask(keys[order])
        suffix_array[positions], ranks[tied] = tied, np.maximum.accumulate(
            (positions + 1) * is_block_start
        )
        unresolved = np.flatnonzero(
            ~(is_block_start & np.append(is_block_start[1:], True))
        )
        positions = positions[unresolved]
        tied = tied[unresolved]
        keys = ranks[tied] << 32 | ranks[np.minimum(tied + prefix_length, size)]
        prefix_length = 2 * prefix_length
    return suffix_array


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    ends = np.cumsum(sizes)
    return np.repeat(starts + sizes - ends, sizes) + np.arange(ends[-1])
