"""Exact multi-phrase matching over term n-grams, using a 64-bit rolling hash."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from haulshare.llm.latent_index import Terms
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 20


class _PhraseTable(NamedTuple):
    """Sorted hashes of same-length phrases, their owner ids, and a prefilter on the hashes' leading bits."""

    hashes: np.ndarray
    owners: np.ndarray
    sieve: np.ndarray


class PhraseIndex(NamedTuple):
    """An index of phrases grouped by term count. Phrases and owner ids have a many-to-many relationship."""

    by_length: dict[int, _PhraseTable]

    @classmethod
    def of(cls, sources: Iterable[tuple[int, np.ndarray, int]]) -> "PhraseIndex":
        """Index all n-grams of each ``(owner id, term hashes, n-gram length)`` tuple."""
        entries, by_length = defaultdict(set), {}
        for owner_id, term_hashes, length in sources:
            if 0 < length <= len(term_hashes):
                entries[length].update(
                    (ngram_hash, owner_id)
                    for ngram_hash in _ngram_hashes(term_hashes, length).tolist()
                )
        for length, pairs in entries.items():
            hashes, owner_ids = np.array(sorted(pairs), np.uint64).T.copy()
            prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
            prefilter[_leading_bits(hashes)] = True
            by_length[length] = _PhraseTable(hashes, owner_ids, prefilter)
        return cls(by_length)

    def search(self, terms: Terms) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched owner id with its start positions in ``terms.hashes``. Matches never span texts."""
        matches = defaultdict(list)
        for length, table in self.by_length.items():
            hashes = _ngram_hashes(terms.hashes, length)
            starts = np.flatnonzero(table.sieve[_leading_bits(hashes)])
            candidates = table.hashes.take(
                np.searchsorted(table.hashes, hashes[starts]), mode="clip"
            )
            starts = starts[
                (candidates == hashes[starts])
                & (starts + length <= terms.first[terms.rows_at(starts) + 1])
            ]
            starts = starts[np.argsort(hashes[starts])]
            unique_hashes, group_offsets = np.unique(hashes[starts], return_index=True)
            for ngram_hash, match_starts in zip(
                unique_hashes, np.split(starts, group_offsets)[1:], strict=True
            ):
                left, right = (
                    np.searchsorted(table.hashes, ngram_hash, side)
                    for side in ("left", "right")
                )
                for owner_id in table.owners[left:right].tolist():
                    matches[owner_id].append(match_starts)
        return (
            (owner_id, np.concatenate(starts)) for owner_id, starts in matches.items()
        )


def _ngram_hashes(term_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(term_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= _HASH_MULTIPLIER
        hashes += term_hashes[offset : offset + len(hashes)]
    return hashes


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)
