"""Learn a vector space partitioning from a nearest-neighbour graph (Dong et al., 2020).

A sample's k-NN graph is split into balanced partitions with few edges between them. A softmax
classifier is then trained to predict the partitions of each vector's neighbours. This extends the
partitioning to all vectors and ranks the partitions to probe for a query.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np

from candlemill.llm.arrays import counts_to_bounds, list_sums, chunk_by_weight
from candlemill.llm.learning import SEED, descend

GRAPH_DEGREE = 10
SAMPLES_PER_PART = 24

_SMOOTHING_STEPS = 40
_TRAINING_STEPS = 400
_MAX_SCORES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each partition for each vector."""
        return unit_vectors @ self.weights + self.bias

    def log_probabilities(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the log-probability of each partition for each vector."""
        logits = self.logits(unit_vectors)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Partition:
    """Coarse partitions defined by a ``top`` router, optionally subdivided by ``inner`` routers.

    A query considers its ``breadth`` most likely coarse partitions and, within those, searches the
    ``probes`` partitions with the highest joint probability under both routers.
    """

    top: Router
    inner: Mapping[int, Router]
    breadth: int = 1
    probes: int = 1

    @classmethod
    def whole(cls, dimension: int) -> "Partition":
        """Create a single partition covering all vectors of the given dimension."""
        return cls(Router(np.zeros((dimension, 1)), np.zeros(1)), {})

    @property
    def bounds(self) -> np.ndarray:
        """Offsets delimiting the leaf partitions of each coarse partition."""
        counts = np.ones(len(self.top.bias), int)
        counts[list(self.inner)] = [len(router.bias) for router in self.inner.values()]
        return counts_to_bounds(counts)

    @property
    def n_parts(self) -> int:
        """The number of leaf partitions."""
        return int(self.bounds[-1])

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the partition ID assigned to each vector."""
        coarse_ids = self.top.logits(unit_vectors).argmax(axis=1)
        part_ids = self.bounds[coarse_ids]
        for part in self.inner.keys() & set(coarse_ids.tolist()):
            part_ids[coarse_ids == part] += (
                self.inner[part].logits(unit_vectors[coarse_ids == part]).argmax(axis=1)
            )
        return part_ids

    def parts_for(
        self, unit_vectors: np.ndarray, sizes: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the flattened partition IDs to probe and the number of partitions per query.

        Each query's partitions together hold more than ``k`` rows.
        """
        selected = []
        counts = []
        coarse_sizes = list_sums(sizes, self.bounds)
        for chunk in self._portions(unit_vectors):
            order = self._coarse_order(unit_vectors[chunk])
            part_ids = self._ranked(
                unit_vectors[chunk],
                order,
                _select_top_parts(coarse_sizes[order], self.breadth, k),
            )
            row_counts = np.where(part_ids < 0, 0, sizes[part_ids])
            is_probed = _select_top_parts(row_counts, self.probes, k) & (row_counts > 0)
            selected.append(part_ids[is_probed])
            counts.append(is_probed.sum(axis=1))
        return np.concatenate(selected), np.concatenate(counts)

    def reaching(
        self, recall: float, queries: np.ndarray, neighbours: np.ndarray
    ) -> "Partition":
        """Return a copy with the smallest breadth and probe count that reach the target recall.

        Recall is measured on the given pairs of ``queries`` and ``neighbours``.
        """
        if not len(queries):
            return replace(self, breadth=len(self.top.bias), probes=self.n_parts)
        order = self._coarse_order(queries)
        part_ids = self.homes(neighbours)
        coarse_ids = np.searchsorted(self.bounds, part_ids, "right") - 1
        # With two levels, the coarse level may use only a third of the total allowed recall loss.
        coarse_recall = 1 - (1 - recall) / 3 if self.inner else recall
        tuned = replace(
            self,
            breadth=_quantile(_compute_probe_depths(order, coarse_ids), coarse_recall),
        )
        is_probed = np.broadcast_to(
            np.arange(order.shape[1]) < tuned.breadth, order.shape
        )
        depths = [
            _compute_probe_depths(
                self._ranked(queries[chunk], order[chunk], is_probed[chunk]),
                part_ids[chunk],
            )
            for chunk in tuned._portions(queries)
        ]
        return replace(tuned, probes=_quantile(np.concatenate(depths), recall))

    def _portions(self, unit_vectors: np.ndarray) -> list[slice]:
        scores_per_query = (
            len(self.top.bias) + self.breadth * np.diff(self.bounds).max()
        )
        return list(
            chunk_by_weight(
                np.full(len(unit_vectors), scores_per_query), _MAX_SCORES_PER_CHUNK
            )
        )

    def _coarse_order(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-self.top.logits(unit_vectors), axis=1, kind="stable")

    def _ranked(
        self, unit_vectors: np.ndarray, order: np.ndarray, is_probed: np.ndarray
    ) -> np.ndarray:
        """Rank the leaves of each query's probed coarse partitions, best first, padding with -1."""
        bounds = self.bounds
        coarse_ids = np.where(is_probed, order, -1)[:, : is_probed.sum(axis=1).max()]
        scores = np.full((*coarse_ids.shape, np.diff(bounds).max()), -np.inf)
        scores[coarse_ids >= 0, 0] = 0
        for part in self.inner.keys() & set(coarse_ids.ravel().tolist()):
            rows, columns = np.nonzero(coarse_ids == part)
            inner_log_probs = self.inner[part].log_probabilities(unit_vectors[rows])
            scores[rows, columns, : inner_log_probs.shape[1]] = inner_log_probs
        scores += np.take_along_axis(
            self.top.log_probabilities(unit_vectors), coarse_ids, 1
        )[..., None]
        part_ids = np.where(
            np.isinf(scores), -1, bounds[coarse_ids, None] + np.arange(scores.shape[2])
        )
        best_first = np.argsort(
            -scores.reshape(len(unit_vectors), -1), axis=1, kind="stable"
        )
        return np.take_along_axis(
            part_ids.reshape(len(unit_vectors), -1), best_first, 1
        )


def fit_router_from_graph(unit_vectors: np.ndarray, edges: np.ndarray) -> Router:
    """Split a k-NN graph into as many partitions as the sample size supports and fit a router."""
    levels = int(np.log2(max(len(unit_vectors) / SAMPLES_PER_PART, 1)))
    if not levels:
        return Partition.whole(unit_vectors.shape[1]).top
    return fit_router(unit_vectors, edges, partition_graph(unit_vectors, edges, levels))


def fit_router_from_points(unit_vectors: np.ndarray) -> Router:
    """Like ``fit_router_from_graph``, for a sample small enough to build its graph in one task."""
    degree = min(GRAPH_DEGREE, len(unit_vectors) - 1)
    neighbours = []
    for chunk in chunk_by_weight(
        np.full(len(unit_vectors), len(unit_vectors)), _MAX_SCORES_PER_CHUNK
    ):
        distances = -unit_vectors[chunk] @ unit_vectors.T
        np.fill_diagonal(distances[:, chunk], np.inf)
        neighbours.append(
            np.argpartition(distances, degree, axis=1)[:, :degree].ravel()
        )
    sources = np.arange(len(unit_vectors)).repeat(degree)
    return fit_router_from_graph(
        unit_vectors, np.array([sources, np.concatenate(neighbours)])
    )


def partition_graph(
    unit_vectors: np.ndarray, edges: np.ndarray, levels: int
) -> np.ndarray:
    """Apply ``levels`` rounds of spectral bisection; partition sizes differ by at most one.

    Averaging over neighbours smooths a random projection along the edges, so splitting at its
    median cuts few edges. All partitions at a level are processed at once.
    """
    rng = np.random.default_rng(SEED)
    n_nodes = len(unit_vectors)
    source, target = np.concatenate([edges, edges[::-1]], axis=1)
    part_ids = np.zeros(n_nodes, int)
    for level in range(levels):
        is_internal = part_ids[source] == part_ids[target]
        source = source[is_internal]
        target = target[is_internal]
        degree = np.bincount(source, minlength=n_nodes) + 1
        sizes = np.bincount(part_ids)
        projection = (
            unit_vectors
            * rng.normal(size=(1 << level, unit_vectors.shape[1]))[part_ids]
        ).sum(axis=1)
        for _ in range(_SMOOTHING_STEPS):
            projection = (
                projection + np.bincount(source, projection[target], n_nodes)
            ) / degree
            projection -= (np.bincount(part_ids, projection) / sizes)[part_ids]
        rank = (
            np.argsort(np.lexsort((projection, part_ids)))
            - (np.cumsum(sizes) - sizes)[part_ids]
        )
        part_ids = 2 * part_ids + (2 * rank >= sizes[part_ids])
    return part_ids


def fit_router(
    unit_vectors: np.ndarray, edges: np.ndarray, part_ids: np.ndarray
) -> Router:
    """Fit by cross-entropy to the partition distribution of each vector and its neighbours."""
    n_parts, (source, target) = part_ids.max() + 1, edges
    soft_labels = np.eye(n_parts, dtype=np.float32)[part_ids]
    np.add.at(soft_labels, (source, part_ids[target]), 1)
    soft_labels /= soft_labels.sum(axis=1, keepdims=True)
    mean = unit_vectors.mean(axis=0)
    scale = np.sqrt(unit_vectors.var(axis=0).sum()) + 1e-6
    inputs = (unit_vectors - mean) / scale
    router = Router(np.zeros((unit_vectors.shape[1], n_parts)), np.zeros(n_parts))

    def compute_gradients(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logits = router.logits(inputs[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels[batch]
        ) / len(batch)
        return inputs[batch].T @ errors, errors.sum(axis=0)

    descend(
        [router.weights, router.bias],
        compute_gradients,
        len(unit_vectors),
        _TRAINING_STEPS,
        rate=0.1,
    )
    return Router(router.weights / scale, router.bias - mean @ router.weights / scale)


def _select_top_parts(sizes: np.ndarray, min_parts: int, k: int) -> np.ndarray:
    """Mark each row's first ``min_parts`` partitions, plus enough to exceed ``k`` vectors."""
    return (np.cumsum(sizes, axis=1) - sizes <= k) | (
        np.arange(sizes.shape[1]) < min_parts
    )


def _compute_probe_depths(ranked_ids: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of each row's target partition, or the row length if it is absent."""
    is_target = ranked_ids == target_ids[:, None]
    return np.where(
        is_target.any(axis=1), is_target.argmax(axis=1) + 1, ranked_ids.shape[1]
    )


def _quantile(depths: np.ndarray, probability: float) -> int:
    return int(np.quantile(depths, probability, method="higher"))
