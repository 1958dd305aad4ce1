"""Link 64-bit fingerprints within a small Hamming distance using vantage-point trees.

A node splits its fingerprints by their Hamming distance to a vantage point. By the triangle inequality, two close
fingerprints have nearly the same distance to it. The inner branch therefore also includes points just beyond its
radius, so every close pair is contained in one branch and no cross-branch comparison is needed. The upper levels of a
tree are fitted on a sample, and their leaves are overlapping shards; each shard's task builds the rest of the tree. The
sample affects only load balancing.

Distances between unrelated fingerprints concentrate around 32, so a three-bit overlap would replicate 29% of them at
every level. However, a pair within three bits is within one bit on one half of the fingerprint. Two trees are therefore
built, each measuring distances on its own half where that splits better, with an overlap of 14%.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulshare.llm.rows import in_sample, settle
from haulshare.llm.words import mix64
from haulshare.session import (
    get_rows_per_task,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

_ALL_BITS = 2**64 - 1
_HALF_MASKS = (2**32 - 1, _ALL_BITS - (2**32 - 1))
_LEAF_SIZE = 256
_MIN_SHARD_SIZE = 2048
_SAMPLE_PER_SHARD = 64
_VANTAGE_TRIALS = 8
_PROBE_SIZE = 512
# Two branches of this fraction hold nearly as many pairs as their parent, so a worse split saves no work.
_MAX_BRANCH_FRACTION = 0.7
_PAIR_BATCH_SIZE = 1 << 20
_LINK_SCHEMA = "node bigint, other bigint"


class _Metric(NamedTuple):
    """A bit mask for Hamming distances, and the maximum masked distance of a pair that the tree must find."""

    mask: int
    reach: int


class _Split(NamedTuple):
    vantage: int
    radius: int
    metric: _Metric

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points of the inner and outer branches."""
        distances = np.bitwise_count((points ^ self.vantage) & self.metric.mask)
        return distances <= self.radius + self.metric.reach, distances > self.radius


class _InternalNode(NamedTuple):
    split: _Split
    children: list


class _Leaf(NamedTuple):
    """A tree leaf. If oversized and too dense to split, it is hashed into groups, and each group pair forms a shard."""

    number: int
    groups: int


def spanning_links(
    nodes: DataFrame, max_distance: int, shard_size: int, sample_size: int
) -> DataFrame:
    """Return (``node``, ``other``) links with the same connected components as all pairs within ``max_distance`` bits.

    Every close pair is found, but a task emits only one link per node, so dense clusters never expand into all pairs.

    Args:
        nodes: a materialized DataFrame of distinct ``fingerprint`` values, each with a unique bigint ``node``.
        shard_size: approximate maximum number of fingerprints that one task holds.
        sample_size: maximum number of fingerprints collected to fit the upper levels of the trees.
    """
    spark, total = nodes.sparkSession, nodes.count()
    shard_size = min(
        shard_size, max(total // get_shuffle_partitions(spark), _MIN_SHARD_SIZE)
    )
    sampled = nodes.filter(
        in_sample(
            col("node"),
            min(_SAMPLE_PER_SHARD * total // shard_size, sample_size),
            total,
        )
    )
    sample = _fingerprint_array(
        sampled.select("fingerprint").limit(sample_size).toArrow()
    )
    sample_per_shard = max(len(sample) * shard_size / max(total, 1), 1)
    leaf_ids = count()
    trees = [
        _build_partition_tree(
            sample, _metrics_for_half(half, max_distance), sample_per_shard, leaf_ids
        )
        for half in range(len(_HALF_MASKS))
    ]

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, tree in enumerate(trees):
                rows, shards = map(
                    np.concatenate,
                    zip(
                        *_assign_shards(
                            tree, _fingerprint_array(batch), np.arange(len(batch))
                        )
                    ),
                )
                sharded = batch.take(rows).append_column(
                    "half", pa.array(np.full(len(rows), half))
                )
                yield sharded.append_column("shard", pa.array(shards))

    def find_shard_links(shard: pa.Table) -> pa.Table:
        pairs = _find_close_pairs(
            _fingerprint_array(shard),
            _metrics_for_half(shard["half"][0].as_py(), max_distance),
            max_distance,
        )
        return pa.table(_link_to_roots(shard["node"].to_numpy(), pairs))

    schema = "node bigint, fingerprint bigint, half bigint, shard bigint"
    sharded = nodes.select("node", "fingerprint").mapInArrow(shard_batches, schema)
    # Repartition explicitly: Spark coalesces partitions by byte size, which greatly underestimates the search cost.
    partitioned = sharded.repartition(get_shuffle_partitions(spark), "half", "shard")
    links = settle(
        partitioned.groupBy("half", "shard").applyInArrow(
            find_shard_links, _LINK_SCHEMA
        )
    )
    # Overlapping shards find the same clusters. Merging their links per partition saves full passes later.
    return links.repartition(links.count() // get_rows_per_task(spark) + 1).mapInArrow(
        _merge_links, _LINK_SCHEMA
    )


def _fingerprint_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _metrics_for_half(half: int, max_distance: int) -> tuple[_Metric, ...]:
    return _Metric(_HALF_MASKS[half], max_distance // 2), _Metric(
        _ALL_BITS, max_distance
    )


def _find_best_split(points: np.ndarray, metrics: tuple[_Metric, ...]) -> _Split | None:
    """Minimise the larger branch over a few vantage points and all radii. Return None if no split saves work."""
    sample = points[:: -(-len(points) // _PROBE_SIZE)]
    vantages = sample[np.argsort(mix64(sample + len(points)))[:_VANTAGE_TRIALS]]
    for metric in metrics:
        distances = np.bitwise_count((vantages[:, None] ^ sample) & metric.mask)
        cumulative_counts = np.cumsum(
            [np.bincount(row, minlength=65 + metric.reach) for row in distances], axis=1
        )
        max_branch_sizes = np.maximum(
            cumulative_counts[:, metric.reach :],
            len(sample) - cumulative_counts[:, :65],
        )
        trial, radius = np.unravel_index(
            max_branch_sizes.argmin(), max_branch_sizes.shape
        )
        if max_branch_sizes[trial, radius] <= _MAX_BRANCH_FRACTION * len(sample):
            return _Split(int(vantages[trial]), int(radius), metric)
    return None


def _build_partition_tree(
    sample: np.ndarray,
    metrics: tuple[_Metric, ...],
    max_size: float,
    leaf_ids: Iterator[int],
) -> _InternalNode | _Leaf:
    if len(sample) <= max_size:
        return _Leaf(next(leaf_ids), 1)
    if (split := _find_best_split(sample, metrics)) is None:
        return _Leaf(next(leaf_ids), math.ceil(2 * len(sample) / max_size))
    return _InternalNode(
        split,
        [
            _build_partition_tree(sample[branch], metrics, max_size, leaf_ids)
            for branch in split.branches(sample)
        ],
    )


def _assign_shards(
    tree: _InternalNode | _Leaf, points: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices into ``points`` and their shard ids. A row appears once for each shard it belongs to."""
    if isinstance(tree, _InternalNode):
        for child, branch in zip(
            tree.children, tree.split.branches(points[rows]), strict=True
        ):
            if branch.any():
                yield from _assign_shards(child, points, rows[branch])
        return
    group = (mix64(points[rows]) % tree.groups).astype(np.int64)
    for offset in range(1, max(tree.groups, 2)):
        other_group = (group + offset) % tree.groups
        yield rows, (tree.number << 32) + np.minimum(
            group, other_group
        ) * tree.groups + np.maximum(group, other_group)


def _find_close_pairs(
    points: np.ndarray, metrics: tuple[_Metric, ...], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all close pairs that this tree must find, in bounded batches. Pairs may repeat."""
    stack = [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        members = points[rows]
        if len(rows) > _LEAF_SIZE and (split := _find_best_split(members, metrics)):
            stack += [rows[branch] for branch in split.branches(members)]
            continue
        chunk_size = max(_PAIR_BATCH_SIZE // len(rows), 1)
        for start in range(0, len(rows), chunk_size):
            is_close = (
                np.bitwise_count(
                    members[start : start + chunk_size, None] ^ members[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            if (is_ordered := left < right).any():
                yield rows[start + left[is_ordered]], rows[start + right[is_ordered]]


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["node"], batch["other"]]) for batch in batches]:
        nodes, rows = np.unique(np.hstack(endpoints), return_inverse=True)
        yield _link_to_roots(nodes, iter([rows.reshape(2, -1)]))


def _link_to_roots(
    nodes: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Run union-find on the row pairs and link each non-root node to the first node of its connected component."""
    parents = np.arange(len(nodes))

    def find_roots(rows: np.ndarray) -> np.ndarray:
        while not np.array_equal(ancestors := parents[rows], parents[ancestors]):
            parents[rows] = parents[ancestors]
        return ancestors

    for left, right in pairs:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = (
                np.maximum(left, right)[left != right],
                np.minimum(left, right)[left != right],
            )
            np.minimum.at(parents, left, right)
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "other": nodes[find_roots(non_roots)]}
    )
