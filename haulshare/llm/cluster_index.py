"""Approximate inner product search using an inverted file (IVF) index over spherical k-means clusters.

Each indexed vector is assigned to its nearest centroids, and a query is compared only with vectors in its own nearest
clusters. With about ``sqrt(n)`` clusters for ``n`` vectors, the cost per query also grows as ``sqrt(n)``. See Sivic and
Zisserman, "Video Google: A Text Retrieval Approach to Object Matching in Videos" (2003).
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

from haulshare.session import register_module_by_value

register_module_by_value(__name__)

_CLUSTER_COUNT_FACTOR = 2
_CLUSTERS_PER_POINT = 2
_KMEANS_ITERATIONS = 8


class ClusterIndex(NamedTuple):
    """Unit-length ``centroids``, with each cluster's vector indices (``members``) and its ``vectors`` as columns."""

    centroids: np.ndarray
    members: list[np.ndarray]
    vectors: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> "ClusterIndex":
        """Cluster the rows by cosine similarity and index all of them. Requires at least one row."""
        unit_vectors = _l2_normalize(vectors)
        cluster_count = min(_CLUSTER_COUNT_FACTOR * isqrt(len(vectors)), len(vectors))
        centroids = unit_vectors[
            np.random.default_rng(0).choice(len(vectors), cluster_count, replace=False)
        ]
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(
                sums,
                assignments := (unit_vectors @ centroids.T).argmax(axis=1),
                unit_vectors,
            )
            centroids = _l2_normalize(sums[np.unique(assignments)])
        members = _assign_to_centroids(unit_vectors, centroids, _CLUSTERS_PER_POINT)
        return cls(
            centroids,
            members,
            [np.ascontiguousarray(vectors[indices].T) for indices in members],
        )

    def search(
        self, queries: np.ndarray, threshold: float, probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (query, vector) pairs with dot product >= ``threshold``, searching ``probes`` clusters each."""
        pairs = []
        queries_by_cluster = _assign_to_centroids(queries, self.centroids, probes)
        for rows, members, vectors in zip(
            queries_by_cluster, self.members, self.vectors, strict=True
        ):
            row, member = np.divmod(
                np.flatnonzero(queries.take(rows, axis=0) @ vectors >= threshold),
                len(members) or 1,
            )
            pairs.append(rows[row] << 32 | members[member])
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)

    def comparisons(self, queries: np.ndarray, probes: int) -> int:
        """Count the dot products that ``search`` computes for these queries, including those with the centroids."""
        clusters = zip(
            _assign_to_centroids(queries, self.centroids, probes),
            self.members,
            strict=True,
        )
        return len(queries) * len(self.centroids) + sum(
            len(rows) * len(members) for rows, members in clusters
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _assign_to_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> list[np.ndarray]:
    """Assign each point to its ``k`` nearest centroids and return the point indices for each centroid."""
    scores = points @ centroids.T
    rows = np.arange(len(points))
    nearest = np.empty(
        (min(k, len(centroids)), len(points)), np.min_scalar_type(len(centroids))
    )
    for assignments in nearest:
        assignments[:] = scores.argmax(axis=1)
        scores[rows, assignments] = -np.inf
    sizes = np.bincount(nearest.ravel(), minlength=len(centroids))
    return np.split(
        np.tile(rows, len(nearest))[np.argsort(nearest.ravel(), kind="stable")],
        np.cumsum(sizes)[:-1],
    )
