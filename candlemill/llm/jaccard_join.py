"""Self-join a corpus on the Jaccard similarity of word shingles to find near-duplicate classes.

1. Texts are deduplicated by shingle set, so exact duplicates are never compared.
2. Representatives that match in a MinHash band share an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks forms a tile that can be processed independently.
3. Candidates are compared a few signature values at a time, and pruned as soon as the posterior
   probability of reaching the threshold falls below the tolerance.
4. Texts are fetched only for the remaining candidates, whose similarity is computed exactly.
5. Tiles emit link counts and a spanning forest, never all pairs, and the forests are merged.

Counting the links among m distinct near-duplicates takes m * m / 2 bitset comparisons, spread over
tiles of bounded size, and each document is shuffled to one tile per block, regardless of the number
of bands. Computing only the classes can skip links within an already connected component, so for
such a family the cost is linear in m.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from candlemill.execution import (
    broadcast_if_small,
    materialize,
    repartition_across_cluster,
)
from candlemill.llm.arrays import to_struct_array
from candlemill.llm.buckets import Buckets
from candlemill.llm.components import connected_components
from candlemill.llm.frames import DOCUMENT_KEY, document_key_columns, with_struct_fields
from candlemill.llm.minhash import ShingleSets, SimilarityConfig
from candlemill.llm.tasks import apply_in_chunks, sanitise_text
from candlemill.llm.tiles import LINKS_SCHEMA, TILE_KEY, TileJoin
from candlemill.operators.keyed import KeyedFrame

_SKETCH_COLUMNS = ("digest", "size", "signature")
# XOR with this mask gives an earlier version an id that can't collide with any real id below
# 2 ** 62 in magnitude.
_EARLIER_VERSION_MASK = 0x5555_5555_5555_5555


def find_similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 600,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates, and ``class_id`` is the smallest id in the connected component. ``block_size``
    affects only the execution plan. Texts that are null or have no words have no links. Rows with a
    null id are dropped. Duplicate ids count as one document, using the text with the smallest hash.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    representatives = materialize(_deduplicate_shingle_sets(sketches))
    buckets = Buckets.of(representatives, similarity).materialized()
    families = materialize(buckets.dense_families(block_size))
    with_family = representatives.join(families.drop("total"), "doc_id", "left")
    with_family = with_family.withColumn("family", coalesce("root", "family")).drop(
        "root"
    )
    tiles = buckets.counting_tiles(families, block_size, similarity.bands)
    links = _links(docs, with_family, tiles, similarity)
    components = connected_components(links.select("doc_id", "root_id"))

    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    n_links = col("copies") - 1 + coalesce("n_links", lit(0))
    with_counts = representatives.join(link_counts, "doc_id", "left").withColumn(
        "n_links", n_links
    )
    return _propagate_classes(sketches, with_counts, components, "n_links").fillna(
        0, "n_links"
    )


def find_near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 600,
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` as in ``find_similarity_classes``, without link counts.

    Edge cases are handled the same way. The first pass connects each family with a few comparisons
    per member. The second runs every comparison that could still merge two classes, so that no
    class is split.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    representatives = materialize(_deduplicate_shingle_sets(sketches))
    buckets = Buckets.of(representatives, similarity).materialized()

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _links(docs, representatives, tiles, similarity).select(
            "doc_id", "root_id"
        )

    components = connected_components(find_edges(buckets.spanning_tiles(block_size)))
    remaining_tiles = materialize(buckets.remaining_tiles(components, block_size))
    if not remaining_tiles.isEmpty():
        components = connected_components(components.union(find_edges(remaining_tiles)))
    return _propagate_classes(sketches, representatives, components)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns.

    ``earlier`` may provide a previous ``text`` for any ``doc_id``, from before a cleaning step
    removed the content that near-duplicates share. Both versions are then used, and a document is
    dropped if either is in a class with a smaller id. Rows with a null id or no words are kept, and
    rows that share an id are kept or dropped together.
    """
    if earlier is None:
        duplicates = find_near_duplicate_classes(docs, similarity).where(
            "doc_id <> class_id"
        )
    else:
        versions = _with_versioned_ids(docs, 0).union(
            _with_versioned_ids(earlier, _EARLIER_VERSION_MASK)
        )
        classes = materialize(find_near_duplicate_classes(versions, similarity))
        linked = classes.where("doc_id <> class_id")
        linked = linked.union(linked.select("class_id", "class_id").distinct())
        with_original_id = materialize(
            linked.join(versions.select("doc_id", "owner").distinct(), "doc_id")
        )
        with_min_id = (
            KeyedFrame.of(with_original_id, ["class_id"])
            .with_totals({"first": F.min("owner")})
            .rows()
        )
        duplicates = with_min_id.where("owner > first").select(
            col("owner").alias("doc_id")
        )
    all_docs = docs.alias("kept")
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id")).alias("gone")
    return all_docs.join(
        duplicate_ids, col("kept.doc_id") == col("gone.doc_id"), "left_anti"
    )


def _with_versioned_ids(docs: DataFrame, mask: int) -> DataFrame:
    original_id = col("doc_id").cast("long")
    return docs.select(
        original_id.bitwiseXOR(mask).alias("doc_id"), "text", original_id.alias("owner")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the shingle set's digest, size and MinHash signature for each document id."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        hashes_per_doc = (
            shingle_sets.hashes[start:end]
            for start, end in pairwise(shingle_sets.bounds)
        )
        signatures = shingle_sets.signatures(similarity.bands * similarity.band_size)
        return to_struct_array(
            digest=pa.array(
                [
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in hashes_per_doc
                ]
            ),
            size=np.diff(shingle_sets.bounds),
            signature=pa.array([signature.tobytes() for signature in signatures]),
        )

    sketch = apply_in_chunks(
        sketch_batch, "digest binary, size long, signature binary", sanitise_text()
    )
    keyed_docs = docs.where("doc_id IS NOT NULL").select(
        *document_key_columns(), "text"
    )
    sketches = with_struct_fields(keyed_docs, sketch, _SKETCH_COLUMNS)
    selected_sketch = F.min(struct("text_hash", *_SKETCH_COLUMNS)).alias("chosen")
    by_id = sketches.groupBy(col("doc_id").cast("long").alias("doc_id"))
    return by_id.agg(selected_sketch).select("doc_id", "chosen.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one representative per non-empty shingle set, each initially in its own family."""
    return (
        sketches.where("size > 0")
        .groupBy(*_SKETCH_COLUMNS)
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("text_hash", "doc_id").alias("text_hash"),
            count("*").alias("copies"),
        )
        .withColumn("family", col("doc_id"))
    )


def _links(
    docs: DataFrame,
    representatives: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the link count and a spanning-forest edge for each representative in each tile."""
    tile_join = TileJoin(similarity)
    members = tiles.join(representatives.drop("digest").hint("merge"), "doc_id")
    candidates = materialize(
        _repartition_by_tile(members).mapInArrow(tile_join.prune, members.schema)
    )
    candidate_keys = broadcast_if_small(candidates.select(*DOCUMENT_KEY).distinct())
    texts = (
        docs.select(*document_key_columns(), "text")
        .join(candidate_keys, list(DOCUMENT_KEY), "left_semi")
        .select("doc_id", sanitise_text().alias("text"))
        .distinct()
    )
    return materialize(
        _repartition_by_tile(candidates.join(texts, "doc_id")).mapInArrow(
            tile_join.verify, LINKS_SCHEMA
        )
    )


def _propagate_classes(
    sketches: DataFrame,
    representatives: DataFrame,
    components: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Propagate each representative's class and ``extra_cols`` to its duplicates."""
    with_root = representatives.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    classes = with_root.select(
        "digest", coalesce("root", "doc_id").alias("class_id"), *extra_cols
    )
    members = (
        KeyedFrame.of(sketches.select("doc_id", "digest"), ["digest"])
        .join(classes, "left")
        .rows()
    )
    return members.select(
        "doc_id", coalesce("class_id", "doc_id").alias("class_id"), *extra_cols
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    return repartition_across_cluster(members, TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block", "doc_id"
    )
