"""Latent semantic search for corpus passages that are similar to a set of query texts.

Texts are split into passages with 50% overlap, each represented as a TF-IDF vector over hashed terms. A randomised SVD
of the query passages and all corpus passages gives a shared latent space; tasks compute the matrix product and only
their sums are collected. Each corpus passage is then projected once and compared by cosine similarity with the query
passages in the nearest clusters. See Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).

Terms that appear in many query passages are down-weighted. Otherwise shared words would dominate the latent
dimensions, and a single space could distinguish only a few hundred passages.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulshare.llm.batches import expand_group_indices, chunk_batches, sum_batches
from haulshare.llm.cluster_index import ClusterIndex
from haulshare.llm.rows import in_sample, settle
from haulshare.llm.words import split_terms
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

STRIDE = 16
PASSAGE_TERMS = 2 * STRIDE
PROBES = 2

# Terms hash to ids below this value, which is reserved for padding passages.
_PADDING_TERM = 1 << 20
_NUM_COMMON_TERMS = 4096
# Projection distorts cosine similarity, so the latent search uses this fraction of the requested threshold.
_LATENT_MARGIN = 0.5
_OVERSAMPLING = 16
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_NOISE_FLOOR = 1e-6
# Weight of the corpus relative to the queries in the SVD. Queries must dominate for their rare terms to be captured.
_CORPUS_WEIGHT = 0.25
_SUM_BLOCK_SIZE = 8
_PASSAGE_BATCH_SIZE = 512
_PASSAGES_PER_SEARCH = 8192


class Terms(NamedTuple):
    """64-bit term hashes for a batch of texts. Text ``i`` spans ``hashes[first[i] : first[i + 1]]``.

    A passage is a sorted row of term ids, with term frequency capped at 2 so that repetitive spam cannot dominate.
    """

    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize the texts into lowercase alphanumeric terms and hash them."""
        words = split_terms(texts)
        return cls(words.hashes(), words.first)

    def of_text(self, row: int) -> np.ndarray:
        """Return the term hashes of the text at ``row``."""
        return self.hashes[self.first[row] : self.first[row + 1]]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``hashes`` to the row indices of their texts."""
        return np.searchsorted(self.first, positions, "right") - 1

    def overlapping_passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, start offsets and term ids of passages starting every ``STRIDE`` terms."""
        lengths = np.diff(self.first)
        rows, passage_idx = expand_group_indices(
            np.maximum(-(-lengths // STRIDE) - 1, lengths > 0)
        )
        return (
            rows,
            STRIDE * passage_idx,
            self._passages(rows, STRIDE * passage_idx, lengths[rows]),
        )

    def even_passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Split each text evenly into as few passages as possible, and return their row indices and term ids."""
        lengths = np.diff(self.first)
        counts = -(-lengths // PASSAGE_TERMS)
        rows, passage_idx = expand_group_indices(counts)
        return rows, self._passages(
            rows,
            *(lengths[rows] * (passage_idx + step) // counts[rows] for step in (0, 1)),
        )

    def _passages(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        term_ids = np.pad(
            self.hashes.astype(np.int32) & (_PADDING_TERM - 1), (0, PASSAGE_TERMS)
        )
        passages = np.lib.stride_tricks.sliding_window_view(term_ids, PASSAGE_TERMS)[
            self.first[rows] + starts
        ]
        passages[np.arange(PASSAGE_TERMS) >= (ends - starts)[:, None]] = _PADDING_TERM
        passages.sort(axis=1)
        passages[:, 2:][passages[:, 2:] == passages[:, :-2]] = _PADDING_TERM
        return passages


class CorpusStats(NamedTuple):
    """Passage-level IDF for each term, plus the corpus texts used to fit a latent space."""

    idf: np.ndarray
    texts: DataFrame
    passage_count: int


class LatentSpace(NamedTuple):
    """A projection of passages onto the leading singular vectors.

    Attributes:
        weights: each term's weight in a passage vector.
        columns: each term's row index in ``loadings``; row 0 is all zeros and represents out-of-vocabulary terms.
        loadings: the right singular vectors, scaled by the term weights.
    """

    weights: np.ndarray
    columns: np.ndarray
    loadings: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project passages into the latent space, normalising by their original norms rather than the projected ones.

        Otherwise a single shared word would look like a perfect match when all the others are out of vocabulary.
        """
        latent = _row_sums(self.loadings, self.columns[passages])
        latent /= _tfidf_norms(passages, self.weights)[:, None]
        return latent


class LatentIndex(NamedTuple):
    """A similarity search index over all passages of a set of queries.

    Attributes:
        owners: the source query of each row in ``passages``.
        clusters: their latent vectors, scaled so that a corpus passage containing a verbatim copy scores about 1.
    """

    idf: np.ndarray
    passages: np.ndarray
    owners: np.ndarray
    space: LatentSpace
    clusters: ClusterIndex

    def search(
        self, terms: Terms, threshold: float, probes: int = PROBES
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(text row, query index, passage start, cosine)`` for each matching pair of passages.

        Candidates come from the ``probes`` latent clusters nearest to each passage. Only these are scored by exact
        TF-IDF cosine, which is returned if it is at least ``threshold`` times that expected of a verbatim copy.
        """
        rows, starts, passages = terms.overlapping_passages()
        for batch in _batch_slices(len(passages), _PASSAGES_PER_SEARCH):
            candidates, query_idx = self.clusters.search(
                self.space.project(passages[batch]), _LATENT_MARGIN * threshold, probes
            )
            for chunk in _batch_slices(len(candidates), _PASSAGES_PER_SEARCH):
                passage_idx = batch.start + candidates[chunk]
                query_passages = self.passages[query_idx[chunk]]
                cosines = _tfidf_cosines(
                    passages[passage_idx], query_passages, self.idf
                )
                is_match = cosines >= threshold * _expected_copy_cosines(query_passages)
                hits = (
                    rows[passage_idx],
                    self.owners[query_idx[chunk]],
                    starts[passage_idx],
                    cosines,
                )
                yield from zip(
                    *(values[is_match].tolist() for values in hits), strict=True
                )


def compute_corpus_stats(
    texts: DataFrame, sample_passages: int | None = None
) -> CorpusStats:
    """Compute passage-level IDF over the entire ``text`` column.

    Latent spaces are also fitted on all texts, or on a hash-based sample of about ``sample_passages`` passages if set.
    """
    counts = sum_batches(texts, _count_passages, (_PADDING_TERM + 1,))
    passage_count = max(int(counts[_PADDING_TERM]), 1)
    idf = np.append(
        1 + np.log((passage_count + 1) / (counts[:_PADDING_TERM] + 1)), 0
    ).astype(np.float32)
    if sample_passages is not None:
        texts = settle(
            texts.filter(in_sample(col("text"), sample_passages, passage_count))
        )
        passage_count = int(
            sum_batches(texts, _count_passages, counts.shape)[_PADDING_TERM]
        )
    return CorpusStats(idf, texts, passage_count)


def build_index(queries: Terms, corpus: CorpusStats, rank: int) -> LatentIndex:
    """Fit a space of up to ``rank`` dimensions and cluster the queries in it. At least one query must have a term."""
    query_rows, passages = queries.even_passages()
    space = _fit_space(passages, corpus, rank)
    latent = space.project(passages)
    copy_scores = np.maximum(
        np.square(latent).sum(axis=1), 1e-12
    ) * _expected_copy_cosines(passages)
    clusters = ClusterIndex.of((latent / copy_scores[:, None]).astype(np.float32))
    return LatentIndex(corpus.idf, passages, query_rows, space, clusters)


def _fit_space(passages: np.ndarray, corpus: CorpusStats, rank: int) -> LatentSpace:
    """Fit a latent space over the terms in ``passages`` and the most common corpus terms."""
    passages = np.unique(passages, axis=0)
    passage_freqs = np.bincount(
        passages[~_is_repeat(passages)], minlength=_PADDING_TERM + 1
    )
    weights = (corpus.idf / np.sqrt(np.maximum(passage_freqs, 1))).astype(np.float32)
    vocabulary = np.setdiff1d(
        np.append(passages, np.argsort(corpus.idf, kind="stable")[:_NUM_COMMON_TERMS]),
        _PADDING_TERM,
    )
    columns = np.zeros(_PADDING_TERM + 1, np.min_scalar_type(len(vocabulary)))
    columns[vocabulary] = np.arange(len(vocabulary)) + 1
    scale = np.append(np.float32(0), weights[vocabulary])[:, None]
    corpus_weight = (
        _CORPUS_WEIGHT * len(passages) / max(corpus.passage_count, len(passages))
    )

    def multiply_gram(basis: np.ndarray) -> np.ndarray:
        add = partial(
            _add_gram_product, weights, columns, (scale * basis).astype(np.float32)
        )
        total = corpus_weight * sum_batches(
            corpus.texts, partial(_accumulate_passages, add), basis.shape
        )
        add(total, passages)
        return scale * total

    loadings = scale * top_singular_vectors(multiply_gram, len(scale), rank)
    return LatentSpace(weights, columns, loadings.astype(np.float32))


def top_singular_vectors(
    multiply_gram: Callable[[np.ndarray], np.ndarray], num_cols: int, rank: int
) -> np.ndarray:
    """Estimate the leading right singular vectors of a matrix A in one pass, using a single multiplication by A'A.

    These are eigenvectors of the Nyström approximation of A'A. Fewer than ``rank`` are returned if A has lower rank.
    """
    test_matrix = np.random.default_rng(0).standard_normal(
        (num_cols, rank + _OVERSAMPLING)
    )
    sketch = multiply_gram(test_matrix)
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_signal = eigenvalues > _NOISE_FLOOR * eigenvalues[-1]
    factor = sketch @ (eigenvectors[:, is_signal] / np.sqrt(eigenvalues[is_signal]))
    return np.linalg.svd(factor, full_matrices=False)[0][:, :rank]


def _batch_slices(count: int, batch_size: int = _PASSAGE_BATCH_SIZE) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _row_sums(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), matrix.shape[1]), np.float32)
    for batch in _batch_slices(len(indices)):
        for column in indices[batch].T:
            sums[batch] += matrix.take(column, axis=0)
    return sums


def _group_sums(
    matrix: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` by group, given ``row_indices`` concatenated in group order. No group may be empty.

    NumPy gathers much faster than it scatters, so groups are summed in small blocks, padded with a zero row.
    """
    n_blocks = -(-sizes // _SUM_BLOCK_SIZE)
    first_block, (group_idx, member_idx) = np.cumsum(
        n_blocks
    ) - n_blocks, expand_group_indices(sizes)
    padded_indices = np.full((n_blocks.sum(), _SUM_BLOCK_SIZE), len(matrix))
    padded_indices.ravel()[
        _SUM_BLOCK_SIZE * first_block[group_idx] + member_idx
    ] = row_indices
    block_sums = _row_sums(np.pad(matrix, ((0, 1), (0, 0))), padded_indices)
    sums = block_sums[first_block]
    if (is_large := n_blocks > 1).any():
        sums[is_large] = _group_sums(
            block_sums[np.repeat(is_large, n_blocks)],
            np.arange(n_blocks[is_large].sum()),
            n_blocks[is_large],
        )
    return sums


def _is_repeat(passages: np.ndarray) -> np.ndarray:
    return np.diff(passages, axis=1, prepend=np.int32(-1)) == 0


def _count_passages(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add each term's passage frequency to ``counts``; the last element holds the total passage count."""
    for chunk in chunk_batches([batch]):
        _, _, passages = Terms.of(chunk["text"]).overlapping_passages()
        np.add.at(
            counts, passages[~_is_repeat(passages) & (passages != _PADDING_TERM)], 1.0
        )
        counts[_PADDING_TERM] += len(passages)


def _accumulate_passages(
    add: Callable[[np.ndarray, np.ndarray], None],
    total: np.ndarray,
    batch: pa.RecordBatch,
) -> None:
    for chunk in chunk_batches([batch]):
        _, _, passages = Terms.of(chunk["text"]).overlapping_passages()
        for passage_slice in _batch_slices(len(passages), _PASSAGES_PER_SEARCH):
            add(total, passages[passage_slice])


def _tfidf_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norms of the TF-IDF vectors. A term's second occurrence raises its squared count from 1 to 4."""
    squares = np.square(idf[passages])
    squares[_is_repeat(passages)] *= 3
    return np.sqrt(squares.sum(axis=1))


def _tfidf_cosines(left: np.ndarray, right: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute the row-wise TF-IDF cosine similarity between the passages in ``left`` and ``right``."""
    offsets = (_PADDING_TERM + 1) * np.arange(len(left))[:, None]
    left_keys = left + offsets
    right_keys = np.append(np.sort(right, axis=1) + offsets, [-1, -1])
    positions = np.searchsorted(right_keys[:-2], left_keys)
    counts = (right_keys[positions] == left_keys).astype(np.float32) + (
        right_keys[positions + 1] == left_keys
    )
    return (counts * np.square(idf[left])).sum(axis=1) / (
        _tfidf_norms(left, idf) * _tfidf_norms(right, idf)
    )


def _expected_copy_cosines(passages: np.ndarray) -> np.ndarray:
    """Estimate each passage's cosine similarity with a full-length passage that contains it verbatim."""
    return np.sqrt((passages != _PADDING_TERM).mean(axis=1))


def _add_gram_product(
    idf: np.ndarray,
    columns: np.ndarray,
    basis: np.ndarray,
    total: np.ndarray,
    passages: np.ndarray,
) -> None:
    """Add T'WT times ``basis`` to ``total``, where T holds term counts and W the inverse squared passage norms."""
    terms = columns[passages]
    if not len(positions := np.flatnonzero(terms)):
        return
    latent = _row_sums(basis, terms) / np.square(_tfidf_norms(passages, idf))[:, None]
    vocab_ids = terms.ravel()[positions]
    counts = np.bincount(vocab_ids)
    unique_ids = np.flatnonzero(counts)
    passage_idx = positions[np.argsort(vocab_ids, kind="stable")] // PASSAGE_TERMS
    total[unique_ids] += _group_sums(latent, passage_idx, counts[unique_ids])
