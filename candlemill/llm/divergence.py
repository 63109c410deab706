"""Measure how each source's term distribution diverges from other sources in the same language.

A source that diverges from all its peers is likely mislabelled, generated or full of boilerplate,
and its most overrepresented terms indicate which. The metric is the chi-square divergence between
smoothed term distributions, stored as integer billionths so that all sums are exact.

Map-side aggregation reduces the corpus to one row per group and term before any shuffle, so skewed
sources and terms are safe. Each language's terms are then hash-partitioned into shards, and its
sources into blocks. A task compares two blocks over one shard (see ``accumulation``), which bounds
its memory regardless of the number of terms and sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from candlemill.execution import materialize, repartition_across_cluster
from candlemill.llm.accumulation import PARTIAL_SUMS_SCHEMA, compare_blocks
from candlemill.llm.arrays import flatten_bytes, chunk_by_weight, find_run_bounds
from candlemill.llm.frames import join_lookup
from candlemill.llm.tasks import sanitise_text
from candlemill.operators.keyed import get_top_n_per_key

GROUP_KEY = ("lang", "source")

_PROBABILITY_SCALE = 1_000_000_000
_TILE_KEY = ("lang", "shard", "low_block", "high_block")
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term binary, n long, n_documents long"
)
_MAX_BYTES_PER_CHUNK = 4 << 20
# Translation table that lowercases A-Z, preserves non-ASCII bytes and zeroes ASCII non-letters.
_TERM_BYTES = bytes(
    byte * (byte > 0x7F or chr(byte).isalpha()) for byte in range(256)
).lower()

# Equivalent DuckDB query for the default settings, with explicit rows for zero counts.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 1)
           // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, n, q, 1 + 1000000000::HUGEINT * (coalesce(n, 0) + 1)
           // sum(coalesce(n, 0) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
    USING (lang, source, term)
), distances AS (
    SELECT lang, own.source, peer.source AS item,
           sum((own.p - peer.p) * (own.p - peer.p) // peer.p) AS value
    FROM shares own JOIN shares peer USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 200
"""


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary consists of the terms in at least ``min_documents`` documents.
    ``smoothing`` is added to every count, and up to ``top_terms`` terms are reported per source.
    ``sources_per_block`` and ``postings_per_task`` affect only the execution plan.
    """

    min_documents: int = 3
    smoothing: int = 1
    top_terms: int = 200
    sources_per_block: int = 1000
    postings_per_task: int = 500_000

    def __post_init__(self):
        if min(self.smoothing, self.sources_per_block, self.postings_per_task) < 1:
            raise ValueError(
                "smoothing and the sizes of blocks and tasks must be positive"
            )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return pairwise divergences and overrepresented terms for each (language, source) group.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    ``pair`` rows, the item is another source in the language and the value is the group's
    divergence from it. In ``term`` rows, the item is a term that is more frequent in the group than
    in the language overall and the value is that term's contribution. Rows are ranked by descending
    value, then by item.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A null ``text``, ``lang``
    or ``source`` is treated as an empty string, duplicate rows count as separate documents, and no
    other column is read. A group with no terms has a uniform distribution, and all divergences are
    0 in a language with an empty vocabulary. Empty input produces no rows.
    """
    sanitised_docs = docs.select(
        *(sanitise_text(name).alias(name) for name in (*GROUP_KEY, "text"))
    )
    postings = materialize(_build_filtered_postings(sanitised_docs, config))
    group_stats = materialize(_compute_group_stats(sanitised_docs, postings, config))
    term_probs = join_lookup(postings, group_stats, GROUP_KEY).withColumn(
        "p", _smoothed_probability("n", "total", config)
    )
    order = [desc("value"), col("item")]

    rank = row_number().over(Window.partitionBy(*GROUP_KEY).orderBy(*order))
    pairs = _compute_divergences(term_probs, group_stats, config).withColumn(
        "rank", rank
    )
    overrepresented = (
        term_probs.withColumn(
            "q", _smoothed_probability("lang_n", "lang_total", config)
        )
        .where("p > q")
        .selectExpr(
            *GROUP_KEY, "string(term) AS item", "(p - q) * (p - q) div q AS value"
        )
    )
    top_terms = get_top_n_per_key(
        overrepresented, GROUP_KEY, order, config.top_terms, "rank"
    )

    def label_part(name: str, df: DataFrame) -> DataFrame:
        return df.select(*GROUP_KEY, lit(name).alias("part"), "item", "value", "rank")

    return label_part("pair", pairs).union(label_part("term", top_terms))


def _build_filtered_postings(docs: DataFrame, config: AuditConfig) -> DataFrame:
    """Count each vocabulary term per group (``n``) and per language (``lang_n``).

    ``leads`` is true for exactly one group per language and term.
    """
    counts = (
        docs.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        .groupBy(*GROUP_KEY, "term")
        .agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
    )
    term_window = Window.partitionBy("term", "lang")
    term_stats = {
        "n_documents": F.sum("n_documents").over(term_window),
        "lang_n": F.sum("n").over(term_window),
        "leads": col("source") == F.min("source").over(term_window),
    }
    filtered = counts.withColumns(term_stats).where(
        col("n_documents") >= config.min_documents
    )
    return filtered.drop("n_documents")


def _compute_group_stats(
    docs: DataFrame, postings: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return each group's ``total`` term count and its language's sizes, block and shard counts."""
    sizes = (
        postings.unionByName(docs.select(*GROUP_KEY), allowMissingColumns=True)
        .groupBy(*GROUP_KEY)
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("total"),
            F.count("n").alias("n_postings"),
            count_if("leads").alias("n_led"),
        )
    )
    sizes = materialize(sizes)
    n_blocks = ceil(F.count("*") / config.sources_per_block)
    n_shards = floor(F.sum("n_postings") / n_blocks / config.postings_per_task) + 1
    lang_stats = sizes.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("n_led").alias("n_terms"),
        n_blocks.alias("n_blocks"),
        n_shards.alias("n_shards"),
    )
    return join_lookup(sizes.select(*GROUP_KEY, "total"), lang_stats, ["lang"])


def _smoothed_probability(count: str, total: str, config: AuditConfig) -> Column:
    """Return a smoothed probability in billionths, with a minimum of 1.

    Uses decimal arithmetic because the intermediate product may exceed 64 bits.
    """
    scaled = (
        f"CAST({count} + {config.smoothing} AS DECIMAL(20, 0)) * {_PROBABILITY_SCALE}"
    )
    return expr(f"1 + {scaled} div greatest({total} + {config.smoothing} * n_terms, 1)")


def _compute_divergences(
    term_probs: DataFrame, group_stats: DataFrame, config: AuditConfig
) -> DataFrame:
    def replicate_to_tiles(
        df: DataFrame, shard: Column, *columns: Column | str
    ) -> DataFrame:
        block = pmod(xxhash64("source"), "n_blocks")
        sharded = df.withColumn("block", block).withColumn("shard", shard)
        paired = sharded.withColumn("other", _explode_range("n_blocks"))
        tile_cols = {
            "low_block": least("block", "other"),
            "high_block": greatest("block", "other"),
        }
        return repartition_across_cluster(
            paired.withColumns(tile_cols).select(*_TILE_KEY, "source", *columns),
            _TILE_KEY,
        )

    postings = replicate_to_tiles(
        term_probs, pmod(xxhash64("term"), "n_shards"), "term", "p"
    )
    # Shard 0 counts every term as absent; each shard then applies a correction for its own terms.
    n_absent = when(col("shard") == 0, col("n_terms")).otherwise(0).alias("n_absent")
    baseline = _smoothed_probability("0", "total", config).alias("baseline")
    members = replicate_to_tiles(
        group_stats, _explode_range("n_shards"), "block", baseline, n_absent
    )
    tiles = members.groupBy(*_TILE_KEY).cogroup(postings.groupBy(*_TILE_KEY))
    return (
        tiles.applyInArrow(compare_blocks, PARTIAL_SUMS_SCHEMA)
        .select(*GROUP_KEY, inline(arrays_zip("item", "value")))
        .where("item <> source")
        .groupBy(*GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Documents in the same group share the most terms, so sort to count them together.
        order = pc.sort_indices(
            batch, [(name, "ascending") for name in GROUP_KEY]
        ).to_numpy()
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for chunk in chunk_by_weight(sizes[order], _MAX_BYTES_PER_CHUNK):
            yield _count_chunk_terms(batch.take(order[chunk]))
        pa.default_memory_pool().release_unused()


def _count_chunk_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document frequencies per group. ``docs`` must be sorted by group."""
    terms, doc_indices = _extract_terms(docs["text"])
    group_bounds = find_run_bounds(
        *(docs[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEY)
    )
    group_start_by_doc = np.repeat(group_bounds[:-1], np.diff(group_bounds))
    term_ids = terms.indices.to_numpy().astype(np.int64)
    pairs, pair_counts = np.unique(
        term_ids * len(docs) + doc_indices, return_counts=True
    )
    term = pairs // len(docs)
    group = group_start_by_doc[pairs % len(docs)]
    run_bounds = find_run_bounds(term, group)
    run_starts = run_bounds[:-1]
    return pa.record_batch(
        {
            **{name: docs[name].take(group[run_starts]) for name in GROUP_KEY},
            "term": terms.dictionary.take(term[run_starts]).cast(pa.binary()),
            "n": np.add.reduceat(pair_counts, run_starts),
            "n_documents": np.diff(run_bounds),
        }
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return every term occurrence in ``texts`` and the index of the text it came from."""
    data, text_offsets = flatten_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    is_term_byte = lowercased != 0
    follows_boundary = np.append(True, ~is_term_byte)
    follows_boundary[text_offsets] = True
    is_term_start = is_term_byte & follows_boundary[:-1]
    term_offsets = np.flatnonzero(np.append(is_term_start[is_term_byte], True))
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(lowercased[is_term_byte])]
    terms = pa.Array.from_buffers(pa.large_binary(), len(term_offsets) - 1, buffers)
    terms_per_text = np.diff(
        np.searchsorted(np.flatnonzero(is_term_start), text_offsets)
    )
    return terms.dictionary_encode(), np.repeat(np.arange(len(texts)), terms_per_text)
