"""Vector space partitioning learned from a bounded sample, and exact nearest-neighbour search within a block."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SMOOTHING_STEPS = 40
_REFINING_STEPS = 8
_TRAINING_STEPS = 300
_TRAINING_BATCH = 1024
_MATRIX_CELLS = 1 << 21


def find_nearest_neighbours(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and distances for each query's ``k`` nearest neighbours.

    Vectors with the query's own id are excluded, and ties are broken by lowest id. A matrix product shortlists all
    candidates up to the k-th distance plus rounding error. Their distances are then computed directly to avoid losing
    precision for close vectors.
    """
    sq_norms = np.square(vectors).sum(axis=1)
    results = []
    for batch in np.array_split(
        np.arange(len(queries)), len(queries) * len(vectors) // _MATRIX_CELLS + 1
    ):
        scores = sq_norms - 2 * queries[batch] @ vectors.T
        not_self = query_ids[batch, None] != ids
        scores[~not_self] = np.inf
        kth = min(k, len(vectors)) - 1
        tol = (
            1e-15
            * vectors.shape[1]
            * (sq_norms.max() + np.square(queries[batch]).sum(axis=1))
        )
        query_idx, vec_idx = np.nonzero(
            not_self & (scores <= (np.partition(scores, kth)[:, kth] + tol)[:, None])
        )
        query_idx = batch[query_idx]
        chunks = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * vectors.shape[1] // _MATRIX_CELLS + 1,
        )
        distances = np.concatenate(
            [
                _l2_norms(queries[query_idx[chunk]] - vectors[vec_idx[chunk]])
                for chunk in chunks
            ]
        )
        order = np.lexsort((ids[vec_idx], distances, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append((query_idx[top_k], vec_idx[top_k], distances[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, summing left to right so that the result does not depend on how the vectors are batched."""
    return np.sqrt(np.square(vectors).cumsum(axis=1)[:, -1])


def partition_graph(
    n_nodes: int,
    src: np.ndarray,
    dst: np.ndarray,
    levels: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Partition a graph's nodes into ``2 ** levels`` balanced parts with a small edge cut.

    Uses recursive bisection. Averaging random values over neighbours approximates each part's Fiedler vector, whose
    median gives the initial cut. Nodes then move to the side containing more of their neighbours, subject to the
    balance constraint.
    """
    src, dst = np.append(src, dst), np.append(dst, src)
    parts = np.zeros(n_nodes, np.int64)
    for _ in range(levels):
        is_internal = parts[src] == parts[dst]
        src, dst = src[is_internal], dst[is_internal]
        degree = np.maximum(np.bincount(src, minlength=n_nodes), 1)
        sizes = np.bincount(parts)
        values = rng.standard_normal(n_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values = values / 2 + np.bincount(src, values[dst], n_nodes) / degree
            values -= (np.bincount(parts, values) / np.maximum(sizes, 1))[parts]
        upper = _upper_half_mask(parts, sizes, values)
        for _ in range(_REFINING_STEPS):
            side = upper - 0.5
            upper = _upper_half_mask(
                parts,
                sizes,
                np.bincount(src, side[dst], n_nodes) + 2 * side * rng.random(n_nodes),
            )
        parts = 2 * parts + upper
    return parts


def _upper_half_mask(
    parts: np.ndarray, sizes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    ranks = np.empty(len(parts), np.int64)
    ranks[np.lexsort((values, parts))] = np.arange(len(parts))
    return ranks >= (sizes.cumsum() - sizes // 2)[parts]


@dataclass(frozen=True)
class Router:
    """A softmax classifier that assigns vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def undivided(cls, dimensions: int) -> Router:
        return cls(np.zeros((dimensions, 1)), np.zeros(1))

    def most_probable(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.weights + self.bias).argmax(axis=1)

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        logits = vectors @ self.weights + self.bias
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class RouterTree:
    """A two-level router: ``trunk`` selects a region, and that region's branch selects a partition within it."""

    trunk: Router
    branches: list[Router]

    @property
    def bounds(self) -> np.ndarray:
        """Partition id offsets: region ``r`` covers ids from ``bounds[r]`` to ``bounds[r + 1]`` (exclusive)."""
        return np.cumsum([0, *(len(branch.bias) for branch in self.branches)])

    def most_probable(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition within its most probable region."""
        regions = self.trunk.most_probable(vectors)
        partitions = self.bounds[regions]
        for region in np.unique(regions):
            in_region = regions == region
            partitions[in_region] += self.branches[region].most_probable(
                vectors[in_region]
            )
        return partitions

    def rankings(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Rank all partitions for each vector by descending probability, yielding batches of bounded size."""
        for batch in np.array_split(
            vectors, len(vectors) * self.bounds[-1] // _MATRIX_CELLS + 1
        ):
            region_logps = self.trunk.log_chances(batch).T
            joint = [
                logp[:, None] + branch.log_chances(batch)
                for logp, branch in zip(region_logps, self.branches)
            ]
            yield np.argsort(-np.hstack(joint), axis=1, kind="stable")


def learn_partitions(
    sample: np.ndarray, src: np.ndarray, dst: np.ndarray, max_parts: int, seed: int
) -> Router:
    """Partition the neighbour graph of ``sample`` and fit a router to the result.

    The number of partitions is capped by both ``max_parts`` and the square root of the sample size.
    """
    levels = min(max_parts, math.isqrt(len(sample))).bit_length() - 1
    if levels < 1:
        return Router.undivided(sample.shape[1])
    rng = np.random.default_rng(seed)
    return _fit_router(
        sample, partition_graph(len(sample), src, dst, levels, rng), src, dst, rng
    )


def _fit_router(
    vectors: np.ndarray,
    parts: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    rng: np.random.Generator,
) -> Router:
    """Train a router with Adam to predict the ``parts`` of each vector and its neighbours (``src`` to ``dst``)."""
    targets = np.zeros((len(vectors), parts.max() + 1))
    np.add.at(
        targets,
        (np.append(src, np.arange(len(parts))), np.append(parts[dst], parts)),
        1,
    )
    targets /= targets.sum(axis=1, keepdims=True)
    centre = vectors.mean(axis=0)
    scale = (vectors - centre).std() or 1.0
    inputs = np.column_stack([(vectors - centre) / scale, np.ones(len(vectors))])

    weights, moment1, moment2 = np.zeros((3, inputs.shape[1], targets.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.permutation(len(inputs))[:_TRAINING_BATCH]
        logits = inputs[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs[batch].T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        lr = 0.05 * (1 - step / (_TRAINING_STEPS + 1))
        weights = weights - lr * moment1 / (1 - 0.9**step) / (
            np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        )
    return Router(weights[:-1] / scale, weights[-1] - centre @ weights[:-1] / scale)
