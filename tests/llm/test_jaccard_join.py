import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlemill.execution import create_local_dataframe
from candlemill.llm import jobs
from candlemill.llm.buckets import Buckets
from candlemill.llm.components import connected_components
from candlemill.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_classes,
    find_similarity_classes,
)
from candlemill.llm.minhash import ShingleSets, SimilarityConfig
from candlemill.llm.tables import read_table
from candlemill.llm.tiles import TILE_KEY
from tests.builders import override_block_rows
from tests.llm.corpora import (
    collect_by_key,
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_jaccard_join(texts: dict, threshold: float = 0.8) -> list[tuple]:
    tokens = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        i: {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))}
        for i, w in tokens.items()
    }
    link_counts, classes = Counter(), {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            link_counts.update([left, right])
            low, high = sorted([classes[left], classes[right]])
            if low != high:
                classes = {
                    i: low if class_id == high else class_id
                    for i, class_id in classes.items()
                }
    return sorted((doc_id, classes[doc_id], link_counts[doc_id]) for doc_id in texts)


def generate_near_duplicates(seed: int, n_docs: int, n_words: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(n_docs):
        tokens = words(seed, n_words)
        for position in rng.sample(range(n_words), rng.randrange(6)):
            tokens[position] = f"edit{rng.randrange(9)}"
        texts.append(" ".join(tokens))
    return texts


@pytest.mark.parametrize(("threshold", "block_size"), [(0.8, 600), (0.8, 7), (0.7, 25)])
def test_clusters_and_chains_match_brute_force(spark, threshold, block_size):
    chain = [" ".join(words(4, 400)[start : start + 100]) for start in range(0, 300, 8)]
    texts = [
        *generate_near_duplicates(1, 120, 120),
        *generate_near_duplicates(2, 15, 60),
        *chain,
    ]
    texts += [generate_text(seed, 50) for seed in range(9, 40)]
    random.Random(0).shuffle(texts)
    result_df = find_similarity_classes(
        make_documents(spark, texts), SimilarityConfig(threshold), block_size
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_join(
        dict(enumerate(texts)), threshold
    )


@pytest.mark.parametrize(("block_size", "hot_rows"), [(600, 1000), (2, 40)])
def test_near_duplicate_classes_match_brute_force(spark, block_size, hot_rows):
    # Each text with a long suffix links to exactly one cluster member and no other document.
    members = [
        f"{generate_text(1, 100)} {generate_text(seed, 8)}" for seed in range(100, 250)
    ]
    suffixed_texts = [
        f"{member} {generate_text(seed, 20)}"
        for seed, member in enumerate(members[:8], 300)
    ]
    texts = [
        *suffixed_texts,
        *members,
        *generate_near_duplicates(2, 15, 60),
        members[0],
        generate_text(3, 50),
    ]
    expected = brute_force_jaccard_join(dict(enumerate(texts)))
    assert [n_links for _, _, n_links in expected[1:8]] == [1] * 7
    with override_block_rows(spark, hot_rows):
        actual = find_near_duplicate_classes(
            make_documents(spark, texts), block_size=block_size
        ).collect()
    assert sorted(actual) == [row[:2] for row in expected]


def test_spanning_and_remaining_tiles_scale_linearly_with_cluster_size(spark):
    n_docs = 50_000
    config = SimilarityConfig(threshold=1.0)
    signature = lit(bytes(config.bands * config.band_size)).alias("signature")
    signatures_df = spark.range(n_docs).select(
        col("id").alias("doc_id"), lit(9).alias("size"), signature
    )
    buckets = Buckets.of(signatures_df, config)

    def get_tile_stats(tiles):
        return (
            tiles.groupBy(*TILE_KEY).count().agg(F.sum("count"), F.max("count")).first()
        )

    def make_component(n_nodes):
        return spark.range(1, n_nodes).selectExpr("id AS node", "0L AS root")

    total_rows, max_tile_rows = get_tile_stats(buckets.spanning_tiles(600))
    assert n_docs < total_rows < 3 * n_docs and max_tile_rows < 200
    total_rows, max_tile_rows = get_tile_stats(
        buckets.remaining_tiles(make_component(n_docs - 5), 600)
    )
    assert n_docs < total_rows < 1.1 * n_docs and max_tile_rows < 750
    assert buckets.remaining_tiles(make_component(n_docs), 600).isEmpty()


def test_large_cluster_is_tiled_once_across_bands(spark):
    n_docs = 15_000
    config = SimilarityConfig()
    rng = np.random.default_rng(1)
    shape = n_docs, config.bands * config.band_size
    signatures = rng.integers(256, size=shape, dtype=np.uint8) * (
        rng.random(shape) < 0.04
    )
    rows = [
        (doc_id, 200, signature.tobytes())
        for doc_id, signature in enumerate(signatures)
    ]
    signatures_df = create_local_dataframe(
        spark, rows, "doc_id long, size long, signature binary"
    )
    buckets = Buckets.of(signatures_df, config).materialized()
    tiles = buckets.counting_tiles(buckets.dense_families(600), 600, config.bands)
    assert n_docs * n_docs / 600 <= tiles.count() < 500_000


def test_deduplication_also_links_documents_by_earlier_text(spark):
    docs = make_documents(
        spark,
        [(-5, generate_text(1, 100)), (2, "stub"), (3, "other stub"), (4, "stub")],
    )
    earlier_docs = make_documents(
        spark,
        [
            (2, generate_text(2, 100)),
            (3, generate_text(1, 98)),
            (4, generate_text(3, 100)),
        ],
    )
    assert sorted(collect_by_key(drop_near_duplicates(docs, earlier=earlier_docs))) == [
        -5,
        2,
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(1, 104),
        generate_text(1, 84),
        generate_text(2, 104),
        generate_text(2, 83),
    ]
    actual = find_similarity_classes(make_documents(spark, texts)).collect()
    assert sorted(actual) == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]


def test_more_minhash_values_allow_stricter_pruning():
    min_ratios = [
        SimilarityConfig().fewest_matches(n_hashes) / n_hashes
        for n_hashes in (36, 144, 276)
    ]
    assert 0.3 < min_ratios[0] < min_ratios[1] < min_ratios[2] < 0.8
    assert SimilarityConfig(tolerance=0.01).fewest_matches(
        36
    ) > SimilarityConfig().fewest_matches(36)


def test_signature_agreement_has_binomial_mean_and_variance():
    texts = [generate_text(seed, length) for seed in range(400) for length in (104, 84)]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures(276)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 276) ** 0.5, rel=0.15)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 250_000)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two  WORDS")]
    rows += [(None, "two words"), (6, "again"), (6, "again")]
    rows += [(7, long_text), (8, long_text + " more")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    classes = sorted(find_similarity_classes(docs).collect())
    assert [row.class_id for row in classes] == [1, 2, 3, 4, 4, 6, 7, 7]
    assert [row.n_links for row in classes] == [0, 0, 0, 1, 1, 0, 1, 1]
    deduplicated = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated] == [None, 1, 2, 3, 4, 6, 6, 7]
    assert preserves_conflicting_columns(deduplicated)


def test_connected_components_handles_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((300, leaf) for leaf in range(200, 250)),
        (7, 7),
    ]
    actual = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 250), 300], 200
    )


def test_connected_components_handles_high_degree_nodes_at_either_endpoint(spark):
    edges = [(hub, leaf) for hub in (5, 900) for leaf in range(10, 60)] + [
        (1, 5),
        (70, 71),
    ]
    with override_block_rows(spark, 10):
        actual = dict(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long")
            ).collect()
        )
    assert actual == dict.fromkeys([5, *range(10, 60), 900], 1) | {71: 70}


def test_handles_skew_from_exact_duplicates_and_empty_texts(spark):
    texts = (
        [generate_text(1, 104)] * 30
        + [generate_text(1, 100), generate_text(2, 100)]
        + [""] * 20
    )
    with override_block_rows(spark, 10):
        actual = sorted(find_similarity_classes(make_documents(spark, texts)).collect())
    assert actual == [(doc_id, 0, 30) for doc_id in range(31)] + [
        (doc_id, doc_id, 0) for doc_id in range(31, 52)
    ]


def test_job_matches_brute_force(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        jobs.jaccard_classes(spark, sample_dir).collect()
    ) == brute_force_jaccard_join(texts)
