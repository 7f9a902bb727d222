"""Learned space partitioning from a sample of points (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small classifier trained on those
labels generalizes them to any point, ranking the partitions by how likely they are to contain that point's neighbours.
"""

from dataclasses import dataclass

import numpy as np

_SWEEPS = 20
_DAMPING = 0.7
_TRAINING_STEPS = 60
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps points to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        neighbours: np.ndarray,
        labels: np.ndarray,
        n_partitions: int,
    ) -> "Router":
        """Fit by gradient descent, using the partition distribution of each point and its neighbours as soft targets."""
        neighbourhood_labels = np.column_stack([labels, labels[neighbours]])
        targets = np.zeros((len(points), n_partitions), np.float32)
        np.add.at(
            targets,
            (np.arange(len(points))[:, None], neighbourhood_labels),
            1 / neighbourhood_labels.shape[1],
        )

        mean = points.mean(axis=0)
        # Scale to at most unit variance in every direction so that one learning rate works for any dataset.
        scale = np.linalg.norm(points - mean, 2) / np.sqrt(len(points)) or 1.0
        inputs = np.column_stack(
            [(points - mean) / scale, np.ones(len(points))]
        ).astype(np.float32)
        weights, velocity = np.zeros((2, inputs.shape[1], n_partitions), np.float32)
        for _ in range(_TRAINING_STEPS):
            logits = inputs @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = (
                inputs.T
                @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
                / len(points)
            )
            velocity = _MOMENTUM * velocity - n_partitions / 8 * gradient
            weights += velocity
        coefficients = weights[:-1].astype(np.float64) / scale
        return cls(coefficients, weights[-1] - mean @ coefficients)

    def route(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top `n_probes` partitions for each point, most probable first."""
        logits = points @ self.weights + self.biases
        return (
            logits.argmax(axis=1)[:, None]
            if n_probes == 1
            else np.argsort(-logits, axis=1, kind="stable")[:, :n_probes]
        )


def partition_knn_graph(
    points: np.ndarray, neighbours: np.ndarray, levels: int
) -> np.ndarray:
    """Split the k-NN graph given by `neighbours` into 2 ** levels partitions whose sizes differ by at most one.

    Each level bisects every partition along its principal axis, then iteratively refines the split by neighbour votes,
    always splitting at the median (balanced label propagation; Ugander and Backstrom, 2013).
    """
    src = np.repeat(np.arange(len(points)), neighbours.shape[1])
    dst = neighbours.ravel()
    edges = np.array([np.concatenate([src, dst]), np.concatenate([dst, src])])
    labels = np.zeros(len(points), np.int64)
    for _ in range(levels):
        edges = edges[:, labels[edges[0]] == labels[edges[1]]]
        scores = (
            _split_at_median(_project_on_principal_axis(points, labels), labels) - 0.5
        )
        for _ in range(_SWEEPS):
            votes = _split_at_median(scores, labels)[edges[1]] - 0.5
            scores = _DAMPING * scores + (1 - _DAMPING) * np.bincount(
                edges[0], votes, len(points)
            )
        labels = 2 * labels + _split_at_median(scores, labels)
    return labels


def _project_on_principal_axis(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Project each point onto the first principal component of its partition, estimated by power iteration."""
    projections = np.random.default_rng(0).standard_normal(len(points))
    for label in np.unique(labels):
        members = np.flatnonzero(labels == label)
        centred = points[members] - points[members].mean(axis=0)
        for _ in range(10):
            axis = projections[members] @ centred
            projections[members] = centred @ (axis / (np.linalg.norm(axis) or 1.0))
    return projections


def _split_at_median(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    sizes = np.bincount(labels)
    is_upper = np.empty(len(values), bool)
    order = np.lexsort((values, labels))
    is_upper[order] = (
        np.arange(len(values)) >= (np.cumsum(sizes) - sizes // 2)[labels[order]]
    )
    return is_upper
