"""Assign MinHash bucket members to comparison tiles of bounded size.

Each bucket is split into blocks, and a tile is a single block or a pair of blocks. Counting links
requires every tile, while finding connected components requires only a few. A large family of
near-duplicates fills a bucket in every band, so for counting it is tiled once, separately.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from candlemill.execution import materialize
from candlemill.llm.minhash import SimilarityConfig
from candlemill.operators.keyed import KeyedFrame, LargeKeys

# Number of shingles for which a document takes up one extra slot in its block.
_SHINGLES_PER_SLOT = 1000
# Small blocks connect a family as well as large ones do, with fewer comparisons.
_SPANNING_BLOCK = 64


@dataclass(frozen=True)
class Buckets:
    """LSH bucket membership, with one row per ``doc_id`` and ``bucket``.

    ``room`` is the member's size in slots, and ``total`` is the sum of ``room`` over the bucket.
    """

    members: KeyedFrame

    @classmethod
    def of(cls, shingle_sets: DataFrame, similarity: SimilarityConfig) -> "Buckets":
        """Build the buckets with two or more members, never sending a hot bucket to one task."""
        bands = similarity.bands
        band_size = similarity.band_size
        band = col("band")
        band_values = substr("signature", band * band_size + 1, lit(band_size))
        bucket = _bucket_hash(band_values, bands) * bands + band
        slots = (1 + floor(col("size") / _SHINGLES_PER_SLOT)).alias("room")
        banded = shingle_sets.withColumn("band", explode(_index_range(lit(bands))))
        members = banded.select("doc_id", bucket.alias("bucket"), slots)

        sizes = members.groupBy("bucket").agg(
            F.count("*").alias("n"), F.sum("room").alias("total")
        )
        shared_buckets = materialize(sizes.where("n > 1"))
        hot_keys = LargeKeys.find(shared_buckets, ["bucket"], F.sum("n"))
        by_bucket = KeyedFrame(("bucket",), members, large_keys=hot_keys).like(members)
        return cls(by_bucket.join(shared_buckets.drop("n").hint("merge")))

    def materialized(self) -> "Buckets":
        """Materialize the buckets so that several tilings can reuse them."""
        return Buckets(self.members.materialized())

    def dense_families(self, block_size: int) -> DataFrame:
        """Return ``root`` and ``total`` for each member of a family that is cheaper to tile whole.

        A family is the set of documents with the same minimum ``doc_id`` across their multi-block
        buckets. It qualifies if tiling it separately produces fewer rows than its members would
        produce in those buckets' tiles. This is only a similarity heuristic: it affects where two
        documents are compared, never whether they are.
        """
        large_buckets = self.members.where(col("total") > block_size)
        with_leader = large_buckets.with_totals({"leader": F.min("doc_id")}).rows()
        tile_rows = F.sum(_count_blocks(col("total"), block_size)).alias("tile_rows")
        leader = F.min("leader").alias("leader")
        members = materialize(
            with_leader.groupBy("doc_id", "room").agg(leader, tile_rows)
        )
        aggregates = {
            "root": F.min("doc_id"),
            "total": F.sum("room"),
            "usual_blocks": avg("tile_rows"),
        }
        families = KeyedFrame.of(members, ["leader"]).with_totals(aggregates).rows()
        is_cheaper = _count_blocks(col("total"), block_size) < col("usual_blocks")
        return families.where(is_cheaper).select("doc_id", "root", "total")

    def counting_tiles(
        self, families: DataFrame, block_size: int, bands: int
    ) -> DataFrame:
        """Return tiles covering all pairs within each family and all other pairs in each bucket.

        Each family gets a negative bucket id in the first band, so none of its pairs is treated as
        already compared in an earlier band.
        """
        family_bucket = -bands * (_bucket_hash(col("root"), bands) + 1)
        small_buckets = self.members.rows().where(col("total") <= block_size)
        members = small_buckets.unionByName(
            families.withColumn("bucket", family_bucket), True
        )
        n_blocks = _count_blocks(col("total"), block_size)
        tiles = _replicate_to_tiles(
            members, _assign_block(n_blocks), _index_range(n_blocks)
        )
        return tiles.union(
            self._between_classes(families.drop("total"), block_size, block_size)
        )

    def spanning_tiles(self, block_size: int) -> DataFrame:
        """Pair each block with its parent in a binary tree, so a member is in at most three tiles.

        The root is its own parent, so all pairs are compared in a single-block bucket.
        """
        n_blocks = _count_blocks(col("total"), min(block_size, _SPANNING_BLOCK))
        block = _assign_block(n_blocks)
        neighbours = array_distinct(
            array(shiftright(block, 1), 2 * block, 2 * block + 1)
        )
        return _replicate_to_tiles(
            self.members.rows(),
            block,
            F.filter(neighbours, lambda other: other < n_blocks),
        )

    def remaining_tiles(self, roots: DataFrame, block_size: int) -> DataFrame:
        """Return the tiles that can still merge components, given the spanning pass's ``roots``."""
        roots = roots.withColumnRenamed("node", "doc_id")
        return self._between_classes(
            roots, min(block_size, _SPANNING_BLOCK), block_size
        )

    def _between_classes(
        self, roots: DataFrame, size_threshold: int, block_size: int
    ) -> DataFrame:
        """Return tiles pairing members with different ``roots`` in buckets over ``size_threshold``.

        Members of a bucket's largest component need not be compared with each other. The remaining
        (minority) members fill the first blocks and are compared with every member. A bucket with
        only one component produces no tiles.
        """
        members = (
            self.members.rows()
            .where(col("total") > size_threshold)
            .join(roots.hint("merge"), "doc_id", "left")
            .withColumn("root", coalesce("root", "doc_id"))
        )
        components = members.groupBy("bucket", "root").agg(F.sum("room").alias("room"))
        largest = F.max(struct("room", "root")).alias("largest")
        mixed_buckets = (
            components.groupBy("bucket")
            .agg(largest, F.count("*").alias("n"))
            .where("n > 1")
        )

        is_minority = col("root") != col("largest.root")
        n_minority_blocks = _count_blocks(
            col("total") - col("largest.room"), block_size
        )
        n_largest_blocks = _count_blocks(col("largest.room"), block_size)
        return _replicate_to_tiles(
            self.members.like(members).join(mixed_buckets).rows(),
            when(is_minority, _assign_block(n_minority_blocks)).otherwise(
                n_minority_blocks + _assign_block(n_largest_blocks)
            ),
            _index_range(
                when(is_minority, n_minority_blocks + n_largest_blocks).otherwise(
                    n_minority_blocks
                )
            ),
        )


def _bucket_hash(values: Column, bands: int) -> Column:
    """Return a hash that can be multiplied by the number of bands without overflow."""
    return shiftrightunsigned(xxhash64(values), 1 + bands.bit_length())


def _count_blocks(slots: Column, block_size: int) -> Column:
    return ceil(slots / block_size).cast("int")


def _assign_block(n_blocks: Column) -> Column:
    """Hash a member to a block, independently for each bucket."""
    return pmod(F.hash("doc_id", "bucket"), n_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _replicate_to_tiles(
    members: DataFrame, block: Column, other_blocks: Column
) -> DataFrame:
    """Replicate each member to every tile that pairs its ``block`` with one of ``other_blocks``."""
    paired = members.withColumn("block", block).withColumn(
        "other", explode(other_blocks)
    )
    return paired.select(
        "doc_id",
        "bucket",
        "block",
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
    )
