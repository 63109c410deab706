"""Compute exact token counts with a two-tier lookup, without shuffling pre-tokens.

A text's count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a compact
broadcast hash table and the rest in a cache on each Python worker; only those missing from both
are encoded. The tiers are purely an optimisation: their contents don't affect the counts.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, struct

from candlemill.llm.arrays import flatten_bytes, list_sums, mix_bits, concat_ranges
from candlemill.llm.bpe import Codec
from candlemill.llm.frames import with_struct_fields
from candlemill.llm.tasks import (
    iter_chunks,
    apply_in_chunks,
    broadcast_model,
    sanitise_text,
)
from candlemill.llm.vocabulary import Vocabulary

_KEY_BYTES = 16
_MAX_CACHED_LENGTH = 64
_SAMPLE_TASKS = 8
_SEED = 42


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    table_size: int = 100_000,
    cache_size: int = 200_000,
    sample_rows: int = 5_000,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each row's full ``text``; both are 0 if null or empty.

    The lookup table holds up to ``table_size`` of the most frequent pre-tokens in a sample of about
    ``sample_rows`` documents, at under 70 bytes each. Each worker caches up to ``cache_size`` more.
    A special token string counts as one token. Rows are counted independently, so duplicate rows
    are preserved and other columns, including ids, don't affect the result.
    """
    codec = Codec(vocabulary)
    frequent_pretokens = find_frequent_pretokens(docs, codec, table_size, sample_rows)
    counter_bc = broadcast_model(
        docs.sparkSession, TokenCounter(codec, frequent_pretokens, cache_size)
    )
    counts = struct(
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        apply_in_chunks(
            lambda texts: counter_bc.value.count(texts), "long", sanitise_text()
        ).alias("n_tokens"),
    )
    return with_struct_fields(docs, counts, ["n_bytes", "n_tokens"])


def find_frequent_pretokens(
    docs: DataFrame, codec: Codec, limit: int, sample_rows: int
) -> pa.Array:
    """Return a sample's most frequent short pre-tokens, merging the top ``limit`` of eight tasks."""
    splitter_bc = broadcast_model(docs.sparkSession, codec.splitter)

    def count_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            pretokens = splitter_bc.value.split(texts)
            counts = zip(
                pretokens.distinct.to_pylist(),
                np.bincount(pretokens.order).tolist(),
                strict=True,
            )
            frequencies.update(
                {
                    pretoken: count
                    for pretoken, count in counts
                    if len(pretoken) < _KEY_BYTES
                }
            )
            if len(frequencies) > 4 * limit:
                frequencies = Counter(dict(frequencies.most_common(2 * limit)))
        if top_counts := dict(frequencies.most_common(limit)):
            yield pa.record_batch(
                {"word": list(top_counts), "count": list(top_counts.values())}
            )

    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.sample(fraction, _SEED).select(sanitise_text().alias("text"))
    partial_counts = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        count_top_pretokens, "word binary, count long"
    )
    total_counts = (
        partial_counts.toArrow().group_by("word").aggregate([("count", "sum")])
    )
    top_pretokens = total_counts.sort_by([("count_sum", "descending")])["word"][:limit]
    return top_pretokens.combine_chunks().cast(pa.large_binary())


class TokenCountTable:
    """An open-addressing hash table mapping distinct pre-tokens of up to 15 bytes to token counts.

    Each key stores the pre-token itself and its length, so hash collisions can't cause false hits.
    """

    def __init__(self, pretokens: pa.Array, counts: np.ndarray):
        capacity = 2 << len(pretokens).bit_length()
        self._keys = np.zeros((capacity, 2), np.uint64)
        self._lengths = np.zeros(capacity, np.uint8)
        keys = _pack_keys(pretokens)
        slots = self._first_slots(keys)
        while len(keys):
            insertable = np.flatnonzero(self._lengths[slots] == 0)
            inserted = insertable[np.unique(slots[insertable], return_index=True)[1]]
            self._keys[slots[inserted]], self._lengths[slots[inserted]] = (
                keys[inserted],
                counts[inserted],
            )
            keys, counts, slots = (
                np.delete(array, inserted, 0) for array in (keys, counts, slots)
            )
            slots = (slots + 1) % capacity

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = _pack_keys(pretokens)
        counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            stored_counts = self._lengths[slots]
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            counts[pending[is_hit]] = stored_counts[is_hit]
            keep_probing = ~is_hit & (stored_counts != 0)
            pending = pending[keep_probing]
            slots = (slots[keep_probing] + 1) % len(self._lengths)
        return counts

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            mix_bits(mix_bits(keys[:, 0]) + keys[:, 1]) % len(self._lengths)
        ).astype(np.int64)


class TokenCounter:
    """A two-tier token counter. When broadcast, it persists across tasks along with its cache."""

    def __init__(self, codec: Codec, frequent_pretokens: pa.Array, cache_size: int):
        self.table = TokenCountTable(
            frequent_pretokens, np.diff(codec.encode_words(frequent_pretokens)[1])
        )
        self.cache: dict[bytes, int] = {}
        self._codec = codec
        self._cache_size = cache_size

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pretokens = self._codec.splitter.split(texts)
        counts = self.table.look_up(pretokens.distinct)
        misses = np.flatnonzero(counts == 0)
        counts[misses] = self._through_cache(pretokens.distinct.take(misses))
        return pa.array(list_sums(counts[pretokens.order], pretokens.bounds))

    def _through_cache(self, pretokens: pa.Array) -> np.ndarray:
        counts = np.array(
            [self.cache.get(pretoken, 0) for pretoken in pretokens.to_pylist()],
            np.int64,
        )
        misses = np.flatnonzero(counts == 0)
        uncached = pretokens.take(misses)
        counts[misses] = np.diff(self._codec.encode_words(uncached)[1])
        if len(self.cache) + len(uncached) > self._cache_size:
            self.cache.clear()
        entries = zip(
            uncached[: self._cache_size].to_pylist(),
            counts[misses].tolist(),
            strict=False,
        )
        self.cache.update(
            entry for entry in entries if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
        return counts


def _pack_keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token's first 15 bytes and its length, capped at 16, into two uint64 values."""
    data, bounds = flatten_bytes(pretokens)
    sizes = np.diff(bounds)
    prefix_sizes = np.minimum(sizes, _KEY_BYTES - 1)
    keys = np.zeros((len(pretokens), _KEY_BYTES), np.uint8)
    keys.ravel()[
        concat_ranges(np.arange(len(pretokens)) * _KEY_BYTES, prefix_sizes)
    ] = data[concat_ranges(bounds[:-1], prefix_sizes)]
    keys[:, -1] = np.minimum(sizes, _KEY_BYTES)
    return keys.view(np.uint64)
