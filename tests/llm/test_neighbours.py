import numpy as np
import pytest

from candlemill.execution import create_local_dataframe
from candlemill.llm import jobs
from candlemill.llm.neighbours import build_index, measure_recall, route_queries, search
from candlemill.llm.routing import partition_graph
from candlemill.llm.tables import SCHEMAS, read_table
from tests.llm.corpora import with_conflicting_columns


def make_embeddings(spark, rows):
    return create_local_dataframe(spark, list(rows), SCHEMAS["embeddings"])


def check_scores_and_compute_recall(results, matrix, query_stride):
    """Assert that ``results`` has exact cosine similarity scores and return its recall@5."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    assert [row.score for row in results] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in results], abs=1e-12
    )
    ground_truth = {
        (q, v)
        for q in range(0, len(unit_vectors), query_stride)
        for v in np.argsort(-similarities[q])[:5]
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
    matrix += 0.2 * rng.normal(size=matrix.shape)
    embeddings = make_embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(embeddings, sample_rows=1500)
    queries = embeddings.where("vec_id % 20 = 0")
    assert index.part_sizes.sum() == 3000
    assert index.partitions[16].probes <= len(index.part_sizes) / 4
    recall = check_scores_and_compute_recall(
        search(index, queries, block_rows=30).collect(), matrix, 20
    )
    assert recall >= 0.9 and measure_recall(index, queries) == pytest.approx(recall)


def test_comparisons_scale_sublinearly_with_row_count(spark):
    rng = np.random.default_rng(4)
    cluster_ids = rng.integers(8, size=20_000)
    latent_coords = rng.normal(size=(20_000, 1, 3))
    offsets = (latent_coords @ rng.normal(size=(8, 3, 12))[cluster_ids])[:, 0]
    matrix = rng.normal(size=(8, 12))[cluster_ids] + 0.1 * offsets

    def count_comparisons(n_rows):
        embeddings = make_embeddings(spark, enumerate(matrix[:n_rows].tolist()))
        index = build_index(embeddings, sample_rows=2000)
        queries = embeddings.where("vec_id < 200")
        results = search(index, queries).select("query_id", "vec_id").collect()
        unit_vectors = matrix[:n_rows] / np.linalg.norm(
            matrix[:n_rows], axis=1, keepdims=True
        )
        nearest = np.argsort(-unit_vectors[:200] @ unit_vectors.T, axis=1)[:, 1:6]
        assert (
            sum(vec_id in nearest[query_id] for query_id, vec_id in results)
            >= 0.9 * nearest.size
        )
        return sum(
            index.part_sizes[row.parts].sum()
            for row in route_queries(index, queries).collect()
        )

    assert count_comparisons(20_000) < 3 * count_comparisons(2000)


def test_search_handles_mixed_dimensions_and_extreme_magnitudes(spark):
    rows_2d = [(0, [3e300, 4e300]), (1, [5e-324, 0.0]), (2, [0.0, 1e-200])]
    vectors_3d = np.random.default_rng(5).normal(size=(60, 3))
    embeddings = make_embeddings(spark, [*rows_2d, *enumerate(vectors_3d.tolist(), 3)])
    results = sorted(
        search(build_index(embeddings), embeddings.where("vec_id IN (0, 3)")).collect()
    )
    assert results[:2] == [(0, 1, 2, pytest.approx(0.8)), (0, 2, 1, pytest.approx(0.6))]
    assert [row[:2] for row in results[2:]] == [(3, rank) for rank in range(1, 6)]
    assert all(row.vec_id > 3 for row in results[2:])


def test_graph_partitions_are_balanced_with_minimal_edge_cut():
    clique_ids = np.arange(80) // 10
    edges = np.array(np.nonzero(clique_ids[:, None] == clique_ids))
    partition_ids = partition_graph(
        np.random.default_rng(2).normal(size=(80, 4)), edges, levels=3
    )
    assert (
        list(np.bincount(partition_ids)) == [10] * 8
        and (partition_ids[edges[0]] == partition_ids[edges[1]]).all()
    )


def test_breaks_ties_among_many_duplicates_by_lowest_id(spark):
    other_vectors = np.random.default_rng(3).normal(size=(200, 3)).tolist()
    embeddings = make_embeddings(
        spark, enumerate([[0.1, 0.2, 0.3]] * 300 + other_vectors)
    )
    results = search(
        build_index(embeddings), embeddings.where("vec_id = 2"), block_rows=16
    ).orderBy("rank")
    assert [row.vec_id for row in results.collect()] == [0, 1, 3, 4, 5]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [-2.0, 0.0])]
    embeddings = with_conflicting_columns(
        make_embeddings(
            spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    results = search(
        build_index(embeddings),
        embeddings.where("vec_id NOT IN (1, 2) OR vec_id IS NULL"),
    )
    assert sorted(results.collect()) == [(0, 1, 1, 0.6), (0, 2, 2, -1.0)]


def test_single_vector_has_no_neighbours(spark):
    embeddings = make_embeddings(spark, [(0, [1.0, 2.0])])
    assert search(build_index(embeddings), embeddings).collect() == []


def test_job_meets_recall_target(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    assert (
        check_scores_and_compute_recall(
            jobs.nearest_neighbours(spark, sample_dir).collect(), matrix, 50
        )
        >= 0.9
    )
