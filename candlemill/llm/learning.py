"""Shared text classifier utilities: feature hashing, bounded training samples and an optimiser.

Features are computed on the executors for both training and scoring. Only the features of a
bounded sample are collected to the driver for fitting, which also caps the model size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from candlemill.execution import materialize
from candlemill.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_bounds,
    concat_ranges,
    find_run_bounds,
)
from candlemill.llm.frames import bounded_sample
from candlemill.llm.tasks import apply_in_chunks, sanitise_text

FEATURE_BITS = 22
SEED = 42


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total feature values in a training sample."""

    rows: int = 20_000
    values: int = 6_000_000


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix, where ``bounds`` holds row offsets into ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds), axis=-1)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        counts = np.diff(self.bounds)[row_indices]
        positions = concat_ranges(self.bounds[row_indices], counts)
        return SparseRows(
            counts_to_bounds(counts), self.columns[positions], self.values[positions]
        )

    def restricted_to(self, columns: np.ndarray) -> "SparseRows":
        """Select the given columns and reindex them from zero."""
        index_map = np.full(1 << FEATURE_BITS, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        reindexed = index_map[self.columns]
        is_selected = reindexed >= 0
        bounds = self.bounds - np.searchsorted(
            np.flatnonzero(~is_selected), self.bounds
        )
        return SparseRows(bounds, reindexed[is_selected], self.values[is_selected])


def count_hashed_terms(
    n_rows: int, *terms: tuple[np.ndarray, np.ndarray]
) -> SparseRows:
    """Build a hashed term-frequency matrix from (row indices, 64-bit hashes) array pairs."""
    columns = (hashes >> (64 - FEATURE_BITS) for _, hashes in terms)
    keys = np.concatenate([rows for rows, _ in terms]) << FEATURE_BITS
    keys = np.sort(keys | np.concatenate(list(columns)).view(np.int64))
    run_bounds = find_run_bounds(keys)
    rows, columns = np.divmod(keys[run_bounds[:-1]], 1 << FEATURE_BITS)
    bounds = np.searchsorted(rows, np.arange(n_rows + 1))
    return SparseRows(
        bounds, columns.astype(np.int32), np.diff(run_bounds).astype(np.float32)
    )


def find_recurring_columns(features: SparseRows) -> np.ndarray:
    """Return the columns present in at least two rows; the rest could only overfit a single row."""
    columns, counts = np.unique(features.columns, return_counts=True)
    return columns[counts > 1]


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[pa.Array], SparseRows],
    limits: SampleLimits,
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels for a deterministic random sample of the labelled documents.

    Rows with a null label, id or text are dropped, and the rest are deduplicated by text and label.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, "doc_id", limits.rows))

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = featurize(texts)
        columns = to_list_array(matrix.columns, matrix.bounds)
        values = to_list_array(matrix.values, matrix.bounds)
        return to_struct_array(columns=columns, values=values)

    features = apply_in_chunks(
        extract_features, "columns array<int>, values array<float>", sanitise_text()
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .select(
            xxhash64("text", "label").alias("draw"), "label", features.alias("features")
        )
        .dropDuplicates(["draw"])
        .select("draw", "label", "features.*", size("features.columns").alias("size"))
    )
    sizes = examples.select("draw", "size").toArrow().sort_by("draw")
    excess_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > limits.values
    ]
    if len(excess_keys):
        examples = examples.where(col("draw") < int(excess_keys[0]))
    sample = examples.orderBy("draw").toArrow()
    flattened = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseRows(counts_to_bounds(sample["size"].to_numpy()), *flattened),
        sample["label"].to_numpy(),
    )


def descend(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_rows: int,
    n_steps: int,
    rate: float,
    batch_size: int = 256,
) -> None:
    """Update ``parameters`` in place using mini-batch Adam with linear learning rate decay."""
    rng = np.random.default_rng(SEED)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, n_steps + 1):
        batch = rng.choice(n_rows, min(batch_size, n_rows), replace=False)
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = gradient_fn(batch)
        for param, grad, (mean, mean_sq) in zip(
            parameters, grads, moments, strict=True
        ):
            grad = np.asarray(grad, param.dtype)
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad * grad - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -np.asarray(values, np.float64)))
