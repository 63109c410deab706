"""Rank vectors by exact cosine similarity within the index partitions each query is routed to."""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    transform,
    xxhash64,
)

from candlemill.execution import repartition_across_cluster
from candlemill.llm.arrays import (
    counts_to_bounds,
    get_parent_indices,
    chunk_by_weight,
    find_run_bounds,
)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_MAX_VALUES_PER_CHUNK = 1 << 21
# Matrix multiplication may round equal similarities differently, so all near ties are rescored.
_ROUNDING_TOLERANCE = 1e-12


def find_nearest_in_parts(
    queries: DataFrame,
    vectors: DataFrame,
    part_sizes: np.ndarray,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours within its ``parts``, excluding its own ID.

    Both inputs have ``vec_id`` and ``embedding``, and each vector has an index partition, ``part``.
    Partitions are concatenated and divided into blocks of about ``block_rows`` rows, which splits
    large partitions and coalesces small ones. A task holds one block in memory and streams its
    queries; each query is sent to a given block only once.
    """
    bounds = counts_to_bounds(part_sizes)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    block_rows = min(block_rows, int(bounds[-1]) // parallelism + 1)
    lookups = (
        bounds,
        part_sizes,
        bounds[:-1] // block_rows,
        (bounds[1:] - 1) // block_rows,
    )
    starts, sizes, first_block, last_block = map(_array_literal, lookups)

    position = starts[col("part")] + pmod(xxhash64("vec_id"), sizes[col("part")])
    vector_df = vectors.withColumns(
        {"block": floor(position / block_rows), "asks": lit(0)}
    )
    blocks = flatten(
        transform("parts", lambda part: sequence(first_block[part], last_block[part]))
    )
    block_parts = F.filter(
        "parts", lambda part: col("block").between(first_block[part], last_block[part])
    )
    query_df = queries.withColumn("block", explode(array_distinct(blocks)))
    query_df = query_df.withColumns({"parts": block_parts, "asks": lit(1)})

    rows = repartition_across_cluster(
        vector_df.unionByName(query_df, allowMissingColumns=True), ["block"]
    )
    rows = rows.sortWithinPartitions("block", "asks", "part")
    matches_df = rows.mapInArrow(partial(_search_blocks, k=k), _MATCHES_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack one or more equal-length embeddings into a matrix, scaling each row by a power of two.

    Scaling leaves cosine similarities bit-identical and prevents overflow or underflow on squaring.
    """
    matrix = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _array_literal(numbers: np.ndarray) -> Column:
    """Build an array literal, sent to Spark as one string rather than element by element."""
    return split(lit(" ".join(map(str, numbers.tolist()))), " ").cast("array<long>")


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    runs = (run for batch in batches for run in _split_by_keys(batch, "block", "asks"))
    for _, block in groupby(runs, lambda run: run["block"][0]):
        searchers = {}
        for is_query, rows in groupby(block, lambda run: run["asks"][0].as_py()):
            if not is_query:
                vector_runs = _split_by_keys(pa.concat_batches(list(rows)), "part")
                searchers = {
                    run["part"][0].as_py(): _PartSearcher(run) for run in vector_runs
                }
            elif searchers:
                yield from (
                    _search_parts(queries, searchers, k)
                    for run in rows
                    for queries in _split_by_dimension(run)
                )


def _split_by_dimension(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dimensions = rows["embedding"].value_lengths().to_numpy()
    return (rows.filter(dimensions == dimension) for dimension in np.unique(dimensions))


def _split_by_keys(rows: pa.RecordBatch, *keys: str) -> Iterator[pa.RecordBatch]:
    bounds = find_run_bounds(*(rows[key].to_numpy() for key in keys))
    return (rows[start:end] for start, end in pairwise(bounds))


class _Matches(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> "_Matches":
        order = np.lexsort((self.vec_id, -self.score, self.query_id))
        query_ids = self.query_id[order]
        top_k = order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]
        return _Matches(*(column[top_k] for column in self))


class _PartSearcher:
    def __init__(self, rows: pa.RecordBatch):
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = to_scaled_matrix(rows["embedding"])
        self._units = normalise_rows(self._vectors)

    def search(
        self, query_ids: np.ndarray, vectors: np.ndarray, k: int
    ) -> Iterator[_Matches]:
        for chunk in chunk_by_weight(
            np.full(len(query_ids), len(self._ids)), _MAX_VALUES_PER_CHUNK
        ):
            yield self._nearest(
                query_ids[chunk], vectors[chunk], min(k, len(self._ids))
            )

    def _nearest(self, query_ids: np.ndarray, vectors: np.ndarray, k: int) -> _Matches:
        approx_scores = normalise_rows(vectors) @ self._units.T
        approx_scores[query_ids[:, None] == self._ids] = -np.inf
        query_idx, vector_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, -k, axis=1)[:, -k, None] - _ROUNDING_TOLERANCE
        )
        scores = np.zeros(len(vector_idx))
        for chunk in chunk_by_weight(
            np.full(len(vector_idx), vectors.shape[1]), _MAX_VALUES_PER_CHUNK
        ):
            left = vectors[query_idx[chunk]]
            right = self._vectors[vector_idx[chunk]]
            norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            scores[chunk] = (left * right).sum(axis=1) / norm_products
        return _Matches(query_ids[query_idx], self._ids[vector_idx], scores).best(k)


def _search_parts(
    queries: pa.RecordBatch, searchers: Mapping[int, _PartSearcher], k: int
) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    vectors = to_scaled_matrix(queries["embedding"])
    part_ids = queries["parts"].flatten().to_numpy()
    query_idx = get_parent_indices(
        counts_to_bounds(queries["parts"].value_lengths().to_numpy())
    )
    matches = [_Matches(query_ids[:0], query_ids[:0], np.zeros(0))]
    part_order = np.argsort(part_ids, kind="stable")
    part_ids = part_ids[part_order]
    query_idx = query_idx[part_order]
    for part_id, searcher in searchers.items():
        selected = query_idx[
            slice(
                *np.searchsorted(
                    part_ids, np.array([part_id, part_id + 1], part_ids.dtype)
                )
            )
        ]
        matches.extend(searcher.search(query_ids[selected], vectors[selected], k))
    top_k = _Matches(*map(np.concatenate, zip(*matches, strict=True))).best(k)
    return pa.record_batch(top_k._asdict())
