"""Approximate cosine nearest neighbour search over partitions learned from a k-NN graph.

A classifier fitted on a bounded sample assigns each vector to one part. If the table is much larger
than the sample, each part is subdivided by its own classifier, fitted on an executor. A query is
routed to its most probable parts, where candidates are ranked exactly. The number of parts to probe
is tuned on held-out vectors, so clustered data needs few probes and unclustered data uses as many
as the target recall requires. Vectors of different dimensions are indexed and searched separately.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill.execution import (
    materialize,
    repartition_across_cluster,
    with_columns_evaluated_once,
)
from candlemill.llm.arrays import to_list_array, counts_to_bounds
from candlemill.llm.frames import bounded_sample
from candlemill.llm.learning import SEED
from candlemill.llm.reranking import (
    to_scaled_matrix,
    find_nearest_in_parts,
    normalise_rows,
)
from candlemill.llm.routing import (
    GRAPH_DEGREE,
    SAMPLES_PER_PART,
    Partition,
    Router,
    fit_router_from_graph,
    fit_router_from_points,
)
from candlemill.llm.tasks import apply_in_chunks, broadcast_model
from candlemill.operators.keyed import apply_per_group, get_top_n_per_key

# Limit on vector elements per task (32 MB). Also caps the total size of the second-level routers.
_VALUES_PER_BLOCK = 1 << 22
_MAX_HELD_OUT = 500
_FEWEST_SUBPARTS, _MOST_SUBPARTS = 4, 128


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their ``part``, the part sizes, and one partition per dimension.

    Part ids are numbered consecutively across partitions.
    """

    rows: DataFrame
    partitions: Mapping[int, Partition]
    part_sizes: np.ndarray


def build_index(
    vectors: DataFrame, target_recall: float = 0.97, sample_rows: int = 16_000
) -> VectorIndex:
    """Build an index over ``vectors`` (``vec_id``, ``embedding``).

    The first level is fitted on at most ``sample_rows`` vectors per dimension, and the second on at
    most 3,072 per part. Rows are dropped if the id is null, or if the vector is null, all zeros, or
    contains a null or non-finite value. Duplicate ids are resolved by keeping the smallest vector.
    """
    df = materialize(_clean_vectors(vectors))
    partitions = {}
    for dim, n_rows in _count_by_dimension(df).items():
        partitions[dim] = Partition.whole(dim)
        if n_rows >= 2 * SAMPLES_PER_PART:
            same_dim_df = df.where(size("embedding") == dim)
            partitions[dim] = _fit_partition(
                same_dim_df, n_rows, target_recall, sample_rows
            )

    def assign_parts(
        partition: Partition, unit_vectors: np.ndarray, offset: int
    ) -> pa.Array:
        return pa.array(offset + partition.homes(unit_vectors), pa.int32())

    df = materialize(
        df.withColumn("part", _apply_by_dimension(df, partitions, assign_parts, "int"))
    )
    counts = df.groupBy("part").count().toArrow()
    part_sizes = np.zeros(
        sum(partition.n_parts for partition in partitions.values()) or 1, int
    )
    part_sizes[counts["part"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(df, partitions, part_sizes)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 5, block_rows: int | None = None
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is double-precision cosine similarity, with ties broken by the smaller id. A query
    never matches its own id, and probes more parts until it has ``k`` candidates or none remain.
    Queries that ``build_index`` would drop return no rows. ``block_rows`` affects only the plan.
    """
    block_rows = block_rows or _rows_per_block(index.partitions)
    return find_nearest_in_parts(
        route_queries(index, queries, k), index.rows, index.part_sizes, k, block_rows
    )


def route_queries(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each valid query with the ``parts`` to probe for its ``k`` nearest neighbours."""
    part_sizes = index.part_sizes

    def select_parts(
        partition: Partition, unit_vectors: np.ndarray, offset: int
    ) -> pa.Array:
        part_ids, counts = partition.parts_for(
            unit_vectors, part_sizes[offset : offset + partition.n_parts], k
        )
        return to_list_array(
            (offset + part_ids).astype(np.int32), counts_to_bounds(counts)
        )

    parts_to_probe = _apply_by_dimension(
        queries, index.partitions, select_parts, "array<int>"
    )
    return with_columns_evaluated_once(
        _clean_queries(index, queries), {"parts": parts_to_probe}
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 5) -> float:
    """Return recall@k of ``search`` against brute force, or 1 if there are no true neighbours."""
    ground_truth = _brute_force_search(
        _clean_queries(index, queries), index.rows, _count_by_dimension(index.rows), k
    )
    retrieved = search(index, queries, k).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    hits, total = joined.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < np.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _count_by_dimension(df: DataFrame) -> dict[int, int]:
    return dict(sorted(df.groupBy(size("embedding")).count().collect()))


def _clean_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return _clean_vectors(queries).where(size("embedding").isin(*index.partitions))


def _apply_by_dimension(
    df: DataFrame, partitions: Mapping[int, Partition], func: Callable, return_type: str
) -> Column:
    """Apply ``func(partition, unit_vectors, part_offset)`` to embeddings grouped by dimension."""
    broadcast = broadcast_model(df.sparkSession, partitions)
    part_offsets = dict(
        zip(
            partitions,
            counts_to_bounds([partition.n_parts for partition in partitions.values()]),
        )
    )

    def process_chunk(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        results = [
            func(
                broadcast.value[dim],
                _units(embeddings.filter(dims == dim)),
                part_offsets[dim],
            )
            for dim in np.unique(dims)
        ]
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    return apply_in_chunks(process_chunk, return_type, col("embedding"))


def _units(embeddings: pa.Array) -> np.ndarray:
    return normalise_rows(to_scaled_matrix(embeddings))


def _rows_per_block(by_dimension: Mapping[int, object]) -> int:
    return _VALUES_PER_BLOCK // max(by_dimension, default=1) + 1


def _brute_force_search(
    queries: DataFrame, vectors: DataFrame, counts: dict[int, int], k: int
) -> DataFrame:
    """Find exact nearest neighbours by treating all vectors of the same dimension as one part."""
    dims = lit(list(counts)).cast("array<int>")
    part = (array_position(dims, size("embedding")) - 1).cast("int")
    queries = queries.withColumn("parts", array(part))
    vectors = vectors.withColumn("part", part)
    return find_nearest_in_parts(
        queries, vectors, np.array([*counts.values(), 0]), k, _rows_per_block(counts)
    )


def _fit_partition(
    df: DataFrame, n_rows: int, target_recall: float, sample_rows: int
) -> Partition:
    """Fit on a sample of same-dimension vectors, holding some out to tune the probe count."""
    sample = materialize(bounded_sample(df, "vec_id", sample_rows))
    table = sample.toArrow().sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    unit_vectors = _units(table["embedding"].combine_chunks())
    graph = _brute_force_search(
        sample, sample, {unit_vectors.shape[1]: len(ids)}, GRAPH_DEGREE
    ).toArrow()
    graph = graph.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    edges = np.searchsorted(
        ids, [graph["query_id"].to_numpy(), graph["vec_id"].to_numpy()]
    )

    permutation = np.random.default_rng(SEED).permutation(len(ids))
    is_train = permutation >= min(len(ids) // 5, _MAX_HELD_OUT)
    train_edges = (np.cumsum(is_train) - 1)[edges[:, is_train[edges].all(axis=0)]]
    query_idx, neighbour_idx = edges[:, ~is_train[edges[0]]]
    coarse = Partition(fit_router_from_graph(unit_vectors[is_train], train_edges), {})
    coarse = coarse.reaching(
        target_recall, unit_vectors[query_idx], unit_vectors[neighbour_idx]
    )

    # A second level only helps if the coarse parts are large and the vectors are clustered.
    is_large = n_rows >= coarse.n_parts * _FEWEST_SUBPARTS * SAMPLES_PER_PART
    if not is_large or coarse.probes > coarse.n_parts / 4:
        return coarse
    is_held_out = expr(f"vec_id IN ({', '.join(map(str, ids[~is_train]))})")
    fine = replace(
        coarse, inner=_fit_inner_routers(df.where(~is_held_out), n_rows, coarse)
    )
    ground_truth = _brute_force_search(
        sample.where(is_held_out), df, {unit_vectors.shape[1]: n_rows}, GRAPH_DEGREE
    )
    neighbours = df.join(F.broadcast(ground_truth), "vec_id").toArrow()
    query_vectors = unit_vectors[
        np.searchsorted(ids, neighbours["query_id"].to_numpy())
    ]
    return fine.reaching(
        target_recall, query_vectors, _units(neighbours["embedding"].combine_chunks())
    )


def _fit_inner_routers(
    df: DataFrame, n_rows: int, coarse: Partition
) -> dict[int, Router]:
    """Fit a second-level router per part in parallel, each on a bounded sample of its vectors."""
    dim = len(coarse.top.weights)
    n_subparts = min(_MOST_SUBPARTS, _VALUES_PER_BLOCK // dim // coarse.n_parts)
    limit = n_subparts * SAMPLES_PER_PART
    sample_key = xxhash64(lit(SEED), "vec_id")
    downsampled_df = df.where(
        pmod(sample_key, lit(n_rows)) < 2 * limit * coarse.n_parts
    )

    def assign_parts(
        partition: Partition, unit_vectors: np.ndarray, _: int
    ) -> pa.Array:
        return pa.array(partition.homes(unit_vectors), pa.int32())

    assigned_df = downsampled_df.withColumn(
        "part", _apply_by_dimension(df, {dim: coarse}, assign_parts, "int")
    )
    samples = get_top_n_per_key(
        repartition_across_cluster(assigned_df, ["part"]),
        ["part"],
        [sample_key],
        limit,
        "place",
    )
    schema = StructType.fromDDL("part int, weights array<double>, bias array<double>")
    fitted = apply_per_group(samples, ["part"], _fit_part, schema).toArrow()
    weights, biases = (fitted[name].to_numpy() for name in ("weights", "bias"))
    routers = (
        Router(flat_weights.reshape(dim, -1), bias)
        for flat_weights, bias in zip(weights, biases)
    )
    return dict(zip(fitted["part"].to_pylist(), routers, strict=True))


def _fit_part(sample: pa.Table) -> pa.Table:
    router = fit_router_from_points(
        _units(sample.sort_by("vec_id")["embedding"].combine_chunks())
    )
    weights = [router.weights.ravel()]
    bias = [router.bias]
    return pa.table({"part": sample["part"][:1], "weights": weights, "bias": bias})
