"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Both corpora are modelled as smoothed distributions over hashed word n-grams. A document's weight is
its log-likelihood ratio under the two. Adding Gumbel noise and taking the top scores samples
without replacement, in proportion to the likelihood ratio. Weights are integers in thousandths of
a nat, so results are independent of summation order.

The texts are scanned twice and never shuffled: each task emits one count per bucket on the first
pass, and a few numeric values per document on the second.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from candlemill.execution import run_concurrently, materialize
from candlemill.llm.arrays import to_struct_array, counts_to_bounds, list_sums
from candlemill.llm.frames import (
    DOCUMENT_KEY,
    document_key_columns,
    keep_documents,
    with_struct_fields,
)
from candlemill.llm.tasks import (
    iter_chunks,
    apply_in_chunks,
    broadcast_model,
    sanitise_text,
)
from candlemill.operators.series import add_row_positions
from candlemill.schemas import POSITION

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_UNITS_PER_NAT = 1000
_MAX_BUCKETS = 1 << 22
_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into ``buckets`` with CRC-32."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 0 < self.buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"n-grams need at least one word, and 1 to {_MAX_BUCKETS} buckets"
            )

    def checksums(self, words: list[bytes]) -> list[int]:
        """Compute the CRC-32 of every n-gram incrementally from that of its (n-1)-gram prefix."""
        ngram_hashes = list(map(zlib.crc32, words))
        # Words never contain NUL bytes, so this prefixes every word except the first with a space.
        continuations = b"\0 ".join(words).split(b"\0")
        all_hashes = ngram_hashes.copy()
        for length in range(1, self.longest):
            ngram_hashes = list(map(zlib.crc32, continuations[length:], ngram_hashes))
            all_hashes += ngram_hashes
        return all_hashes

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened feature buckets, per-text offsets into them and per-text word counts."""
        checksums, n_features, n_words = [], [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = text.translate(_WORD_BYTES).split()
            text_checksums = self.checksums(words)
            checksums += text_checksums
            n_features.append(len(text_checksums))
            n_words.append(len(words))
        buckets = np.fromiter(checksums, np.uint32, len(checksums)) % self.buckets
        return buckets, counts_to_bounds(n_features), np.array(n_words, np.int64)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target to source probability, in thousandths of a nat."""

    features: HashedNgrams
    gains: np.ndarray


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit an importance model on the ``text`` columns of both tables, with add-one smoothing.

    Null and empty texts have no features, and duplicate rows are counted each time. A table with
    no features is treated as a uniform distribution.
    """
    source_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: _count_buckets(docs, features) + 1.0,
        lambda: _count_buckets(target, features) + 1.0,
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    log_ratios = [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(log_ratios, np.int64))


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (sum of log ratios); all 0 if no words."""
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def compute_weights(texts: pa.Array) -> pa.Array:
        buckets, bounds, n_words = model_broadcast.value.features.of_texts(texts)
        weight = list_sums(model_broadcast.value.gains[buckets], bounds)
        return to_struct_array(
            n_words=n_words, n_features=np.diff(bounds), weight=weight
        )

    schema = ", ".join(f"{name} long" for name in _WEIGHT_COLUMNS)
    return with_struct_fields(
        docs, apply_in_chunks(compute_weights, schema, sanitise_text()), _WEIGHT_COLUMNS
    )


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return each row's key, ``add_importance_weights`` columns, noisy ``score`` and ``rank``.

    Samples ``percent`` percent of the rows with at least ``min_words`` words, rounded down, and
    ranks them from 1 by descending score, breaking ties by ascending ID. Other rows get a null
    rank. The noise depends only on ``seed`` and the ID; a null ID hashes as an empty string and
    sorts first. Duplicate rows are sampled individually and get consecutive ranks. Ranking uses a
    range-partitioned sort rather than a single task.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    weighted_df = add_importance_weights(
        docs.select(*document_key_columns(), "text"), model
    ).drop("text")
    score = col("weight") + _gumbel_noise(seed)
    is_eligible = col("n_words") >= min_words
    scored_df = materialize(
        weighted_df.withColumns({"score": score, "can_be_drawn": is_eligible})
    )
    sample_size = scored_df.where("can_be_drawn").count() * percent // 100

    sort_key_df = scored_df.withColumn("shortfall", -col("score"))
    ranked_df = add_row_positions(
        sort_key_df, ["can_be_drawn"], ["shortfall", *DOCUMENT_KEY]
    )
    rank = when(col("can_be_drawn") & (col(POSITION) < sample_size), col(POSITION) + 1)
    return ranked_df.select(
        *DOCUMENT_KEY, *_WEIGHT_COLUMNS, "score", rank.alias("rank")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the full rows selected by ``sample_documents``, including all their duplicates."""
    ranked_df = sample_documents(
        docs, fit_importance(docs, target), percent, min_words, seed
    )
    return keep_documents(docs, ranked_df.dropna(subset="rank"))


def _count_buckets(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                counter.update(features.of_texts(chunk)[0].tolist())
        columns = [
            pa.array(values, pa.int64())
            for values in (counter.keys(), counter.values())
        ]
        yield pa.record_batch(columns, names=["bucket", "n"])

    partial_counts_df = texts.select(sanitise_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    bits = conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return floor(-_UNITS_PER_NAT * ln(-ln((bits + 0.5) / 2**32)))
