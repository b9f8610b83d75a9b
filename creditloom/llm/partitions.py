"""Learn a partitioning of a vector space from a sample.

The sample's k-NN graph is split into balanced partitions, and a small network is trained to predict
the partitions of a vector's neighbours (Dong et al., "Learning Space Partitions for Nearest
Neighbor Search", 2020). Each partition can be subdivided in the same way, using its own sample.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

from creditloom.llm.arrays import lengths_to_bounds
from creditloom.llm.learning import Adam, minibatches, init_layer_weights
from creditloom.llm.vectors import normalize_rows

_GRAPH_DEGREE = 12
_ROWS_PER_BATCH = 256
_SMOOTHING_STEPS = 60
_REFINING_STEPS = 30
_BALANCING_STEPS = 3
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 500


def build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each row's nearest neighbours by inner product, excluding itself.

    Requires at least two rows.
    """
    degree = min(_GRAPH_DEGREE, len(sample) - 1)
    queries = normalize_rows(sample).astype(np.float32)
    candidates = (sample / np.abs(sample).max()).astype(np.float32)
    graph = np.empty((len(sample), degree), np.int64)
    for start in range(0, len(sample), _ROWS_PER_BATCH):
        scores = queries[start : start + _ROWS_PER_BATCH] @ candidates.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        graph[start : start + _ROWS_PER_BATCH] = np.argpartition(scores, -degree)[
            :, -degree:
        ]
    return graph


def partition_graph(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the nodes into ``2**levels`` equal-sized partitions with a small edge cut.

    Uses recursive spectral bisection. Repeatedly averaging random values over neighbours finds the
    direction in which a partition is least connected, and the partition is split at the median.
    """
    num_nodes = len(graph)
    edges = np.array([np.arange(num_nodes).repeat(graph.shape[1]), graph.ravel()])
    edges = np.concatenate([edges, edges[::-1]], axis=1)
    labels = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        src, dst = edges = edges[:, labels[edges[0]] == labels[edges[1]]]
        degrees = np.bincount(src, minlength=num_nodes)
        sizes = np.bincount(labels)
        values = rng.normal(size=num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values += (values + np.bincount(src, values[dst], num_nodes)) / (
                degrees + 1
            )
            values -= np.bincount(labels, values)[labels] / sizes[labels]
        ranks = (
            np.argsort(np.lexsort((values, labels)))
            - (np.cumsum(sizes) - sizes)[labels]
        )
        labels = 2 * labels + (ranks >= sizes[labels] // 2)
    return labels


def refine_partitions(graph: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Reduce the edge cut while preserving partition sizes, since bisection cannot undo a split.

    Soft assignments are propagated between neighbours and normalized to keep partition totals
    equal. Each partition is then filled to capacity with its highest-weighted nodes.
    """
    capacity = np.bincount(labels)
    weights = np.eye(len(capacity), dtype=np.float32)[labels]
    for _ in range(_REFINING_STEPS):
        weights = (
            sum((weights[neighbours] for neighbours in graph.T), weights) ** 2 + 1e-6
        )
        for axis in (1, *(0, 1) * _BALANCING_STEPS):
            weights /= weights.sum(axis=axis, keepdims=True)

    refined = np.full(len(labels), -1)
    while len(unassigned := np.flatnonzero(refined < 0)):
        scores = np.where(capacity > 0, weights[unassigned], -1)
        order = np.lexsort((-scores.max(axis=1), scores.argmax(axis=1)))
        unassigned = unassigned[order]
        preferred = scores.argmax(axis=1)[order]
        fits = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        refined[unassigned[fits]] = preferred[fits]
        capacity -= np.bincount(preferred[fits], minlength=len(capacity))
    return refined


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that predicts the partitions of a vector's neighbours."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int, seed: int) -> Self:
        """Learn ``2**levels`` partitions from the rows of a sample."""
        rng = np.random.default_rng(seed)
        router = cls(
            init_layer_weights(rng, sample.shape[1] + 1, _HIDDEN_UNITS),
            init_layer_weights(rng, _HIDDEN_UNITS, 1 << levels),
        )
        if levels:
            graph = build_knn_graph(sample)
            labels = refine_partitions(graph, partition_graph(graph, levels, rng))
            router._train(
                _prepare_inputs(sample), np.column_stack([labels, labels[graph]]), rng
            )
        return router

    @property
    def partitions(self) -> int:
        """The number of output partitions."""
        return self.second.shape[1]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log-probability of each partition, one row per vector."""
        logits = np.maximum(_prepare_inputs(vectors) @ self.first, 0) @ self.second
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _train(
        self, inputs: np.ndarray, neighbour_labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        inputs = inputs.astype(np.float32)
        optimizer = Adam([self.first, self.second], rate=0.01, decay=0.3)
        for batch_indices in minibatches(
            rng, len(inputs), _ROWS_PER_BATCH, _TRAINING_STEPS
        ):
            hidden = np.maximum(inputs[batch_indices] @ self.first, 0)
            logits = hidden @ self.second
            logits_grad = np.exp(logits - logits.max(axis=1, keepdims=True))
            logits_grad /= logits_grad.sum(axis=1, keepdims=True)
            targets = (
                np.arange(len(batch_indices))[:, None],
                neighbour_labels[batch_indices],
            )
            np.subtract.at(
                logits_grad, targets, np.float32(1 / neighbour_labels.shape[1])
            )
            hidden_grad = logits_grad @ self.second.T * (hidden > 0)
            optimizer.step(
                [inputs[batch_indices].T @ hidden_grad, hidden.T @ logits_grad]
            )


class RouterTree:
    """A two-level router in which ``branches`` subdivide some of the ``root`` partitions.

    Leaf partitions are numbered in root partition order.
    """

    def __init__(self, root: Router, branches: Mapping[int, Router]):
        self._root, self._branches = root, branches
        leaf_counts = np.ones(root.partitions, np.int64)
        leaf_counts[list(branches)] = [
            branch.partitions for branch in branches.values()
        ]
        self._bounds = lengths_to_bounds(leaf_counts)
        self.dimension, self.partitions = len(root.first) - 1, int(self._bounds[-1])

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf partition, taking the most probable choice at both levels."""
        root_ids = self._root.scores(vectors).argmax(axis=1)
        leaf_ids = self._bounds[root_ids]
        for part, branch in self._branches.items():
            leaf_ids[root_ids == part] += branch.scores(
                vectors[root_ids == part]
            ).argmax(axis=1)
        return leaf_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids in descending order of probability, one row per vector."""
        scores = self._root.scores(vectors).repeat(np.diff(self._bounds), axis=1)
        for part, branch in self._branches.items():
            scores[:, self._bounds[part] : self._bounds[part + 1]] += branch.scores(
                vectors
            )
        return np.argsort(-scores, axis=1, kind="stable")


def _prepare_inputs(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [normalize_rows(vectors) * vectors.shape[1] ** 0.5, np.ones(len(vectors))]
    )
