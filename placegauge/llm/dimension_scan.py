"""Scan blocks of vectors a few dimensions at a time, pruning candidates early.

Implements ADSampling (Gao and Long, 2023) on column blocks (Kuffo, Krippner and Boncz, 2025). After a random
rotation, the fraction of a squared distance contributed by the first ``d`` of ``D`` dimensions follows a
Beta(d / 2, (D - d) / 2) distribution. A candidate is pruned once its partial distance rejects the hypothesis
that it is as close as the query's current k-th nearest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from placegauge.llm.texts import run_positions

BLOCK_DIMENSIONS = 16

# Above this fraction of active pairs, a dense matrix product is cheaper than gathering only the active ones.
_DENSE_FRACTION = 0.1

# Tolerance that exceeds the float32 rounding error in a squared distance between unit vectors.
_SLACK = 1e-4


@dataclass(frozen=True)
class SphereTransform:
    """Maps vectors onto a rotated unit sphere, reducing maximum inner product search to nearest-neighbour search.

    Stored vectors are divided by the maximum norm and padded to unit length with an extra dimension, which is 0
    for queries (Neyshabur and Srebro, 2015). An outlier with a very large norm pushes all other vectors towards the
    pole of that dimension, where partial distances cannot separate them, so each block uses its own maximum norm.
    """

    rotation: np.ndarray
    max_norm: float

    @classmethod
    def random(cls, dimensions: int, max_norm: float, seed: int) -> SphereTransform:
        """Create a transform with a uniformly random rotation."""
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions + 1,) * 2)
        )
        return cls(q * np.sign(r.diagonal()), max_norm)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the original vectors."""
        return len(self.rotation) - 1

    @property
    def cuts(self) -> np.ndarray:
        """The start dimension of each column block after the first."""
        return np.arange(BLOCK_DIMENSIONS, self.dimensions, BLOCK_DIMENSIONS)

    def place_stored(
        self, vectors: np.ndarray, max_norm: float | None = None
    ) -> np.ndarray:
        """Transform stored vectors. ``max_norm`` overrides the transform's own and must bound every vector's norm."""
        scaled = vectors.astype(np.float64) / (max_norm or self.max_norm)
        extra_dim = np.sqrt((1 - squared_norms(scaled)).clip(0))
        return (np.column_stack([scaled, extra_dim]) @ self.rotation).astype(np.float32)

    def place_queries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the transformed query vectors and their original norms."""
        norms = np.sqrt(squared_norms(vectors.astype(np.float64)))
        return (vectors / norms[:, None] @ self.rotation[:-1]).astype(np.float32), norms

    def critical_shares(self, significance: float) -> np.ndarray:
        """Return, per column block, the cumulative fraction of a squared distance exceeded with probability ``significance``."""
        grid = (np.arange(100_000) + 0.5) / 100_000
        total_dims = len(self.rotation)
        critical_values = []
        for scanned_dims in self.cuts:
            log_density = (scanned_dims / 2 - 1) * np.log(grid) + (
                (total_dims - scanned_dims) / 2 - 1
            ) * np.log1p(-grid)
            cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
            critical_values.append(
                (
                    np.searchsorted(
                        cumulative_mass, (1 - significance) * cumulative_mass[-1]
                    )
                    + 1
                )
                / len(grid)
            )
        return np.array([*critical_values, 1.0])


@dataclass(frozen=True)
class VectorBlock:
    """Vector ids, original vectors, transformed vectors split into column blocks, and the norm used to scale them."""

    ids: np.ndarray
    originals: np.ndarray
    columns: list[np.ndarray]
    max_norm: float = 1.0

    def take(self, indices: np.ndarray) -> VectorBlock:
        """Return a block containing the vectors at the given indices."""
        columns = [column_block[indices] for column_block in self.columns]
        return VectorBlock(
            self.ids[indices], self.originals[indices], columns, self.max_norm
        )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between ``points`` (rows) and ``other_points`` (columns)."""
    distances = (-2 * points) @ other_points.T
    distances += squared_norms(points)[:, None]
    distances += squared_norms(other_points)
    return distances


def top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` highest scores, breaking ties by the smaller id."""
    order = np.lexsort((ids, -scores, query_idx))
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]


def merge_top_k(
    best_hits: Sequence[np.ndarray], new_hits: Sequence[np.ndarray], k: int
) -> list[np.ndarray]:
    """Merge two sets of hits into each query's sorted top ``k``. The first three columns are query, id and score."""
    merged = [np.concatenate(pair) for pair in zip(best_hits, new_hits, strict=True)]
    top_idx = top_k_per_query(*merged[:3], k)
    return [values[top_idx] for values in merged]


def prune_candidates(
    queries: VectorBlock,
    block: VectorBlock,
    radii: np.ndarray,
    critical_shares: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the hypothesis test after every column block.

    ``radii`` are the per-query squared distance thresholds. While many pairs are active, each column block is
    computed densely for all pairs; after that, only the active pairs are read.
    """
    thresholds = (radii[:, None] * critical_shares + _SLACK).astype(np.float32)
    is_active = queries.ids[:, None] != block.ids
    partial_dists = np.zeros(is_active.shape, np.float32)
    step = 0
    while (
        step < len(critical_shares)
        and np.count_nonzero(is_active) > _DENSE_FRACTION * is_active.size
    ):
        partial_dists += squared_distances(queries.columns[step], block.columns[step])
        is_active &= partial_dists <= thresholds[:, [step]]
        step += 1
    if step == len(critical_shares) and k < len(block.ids):
        is_active &= (
            partial_dists
            <= np.partition(np.where(is_active, partial_dists, np.inf), k - 1)[
                :, [k - 1]
            ]
            + _SLACK
        )

    query_idx, candidate_idx = np.nonzero(is_active)
    partial_dists = partial_dists[query_idx, candidate_idx]
    for sparse_step in range(step, len(critical_shares)):
        partial_dists += squared_norms(
            queries.columns[sparse_step][query_idx]
            - block.columns[sparse_step][candidate_idx]
        )
        passed = partial_dists <= thresholds[query_idx, sparse_step]
        query_idx = query_idx[passed]
        candidate_idx = candidate_idx[passed]
        partial_dists = partial_dists[passed]
    return query_idx, candidate_idx


def scan_block(
    queries: VectorBlock,
    block: VectorBlock,
    radii: np.ndarray,
    critical_shares: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate id and inner product of each query's top ``k`` candidates after pruning.

    Inner products are summed from the original vectors in float64, one dimension at a time, so equal vectors tie.
    """
    query_idx, candidate_idx = prune_candidates(
        queries, block, radii, critical_shares, k
    )
    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(
        queries.originals.T, block.originals.T, strict=True
    ):
        scores += np.multiply(
            query_values[query_idx], candidate_values[candidate_idx], dtype=np.float64
        )
    top_idx = top_k_per_query(query_idx, block.ids[candidate_idx], scores, k)
    return query_idx[top_idx], block.ids[candidate_idx[top_idx]], scores[top_idx]


def scan_blocks(
    queries: VectorBlock,
    probes: Iterable[tuple[VectorBlock, np.ndarray]],
    min_scores: np.ndarray,
    query_norms: np.ndarray,
    critical_shares: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Run ``scan_block`` over several blocks, each paired with the indices of the queries that probe it.

    ``min_scores`` are the per-query inner product thresholds. They rise as hits accumulate, so later blocks are
    pruned earlier. A query skips any block whose maximum norm is too small to reach its threshold.
    """
    best_hits = [np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.float64)]
    min_scores = min_scores.copy()
    for block, probing_idx in probes:
        radii = 2 - 2 * min_scores[probing_idx] / (
            query_norms[probing_idx] * block.max_norm
        )
        probing_idx = probing_idx[radii >= -_SLACK]
        radii = radii[radii >= -_SLACK]
        if len(probing_idx):
            query_idx, hit_ids, scores = scan_block(
                queries.take(probing_idx), block, radii, critical_shares, k
            )
            query_idx, _, scores = best_hits = merge_top_k(
                best_hits, (probing_idx[query_idx], hit_ids, scores), k
            )
            is_kth = run_positions(query_idx) == k - 1
            np.maximum.at(min_scores, query_idx[is_kth], scores[is_kth])
    return best_hits
