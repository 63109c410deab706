"""Word shingling, MinHash signatures and Jaccard similarity estimation."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import (
    counts_to_bounds,
    mix_bits,
    get_parent_indices,
    chunk_by_weight,
    concat_ranges,
    find_run_bounds,
)
from candlemill.llm.tasks import iter_chunks
from candlemill.llm.words import Characters, split_on_whitespace, hash_spans

# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_MAX_WORDS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for matching texts with shingle Jaccard similarity >= ``threshold``.

    A shingle is ``shingle_words`` consecutive lowercased, whitespace-delimited words; a shorter
    text is a single shingle. ``tolerance`` bounds the probability that a pair exactly at the
    threshold shares no band of ``band_size`` MinHash values. It is also the posterior probability
    below which a candidate is pruned. For thresholds under 0.7, smaller bands are cheaper.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 6
    tolerance: float = 1e-6

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to keep the false negative rate within the tolerance."""
        miss_probability = max(1 - self.threshold**self.band_size, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(miss_probability))

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches out of ``n_compared`` values needed to keep a candidate.

        This requires P(similarity >= threshold | matches) >= tolerance under a uniform prior.
        """
        grid = (np.arange(1000) + 0.5) / 1000
        p_match = grid + (1 - grid) * _COLLISION_PROBABILITY
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(p_match) + (n_compared - matches) * np.log1p(
            -p_match
        )
        density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        tail = density[:, grid >= min(self.threshold, grid[-1])].sum(
            axis=1
        ) / density.sum(axis=1)
        return int(np.argmax(tail >= self.tolerance))


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build each text's set of shingles of ``shingle_size`` words."""
        results = [
            _distinct_shingles(chunk, shingle_size) for chunk in iter_chunks(texts)
        ]
        hashes, sizes = map(np.concatenate, zip(*results, strict=True))
        return cls(hashes, counts_to_bounds(sizes))

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Compute a signature of ``n_hashes`` one-byte MinHash values for each set."""
        is_nonempty = np.diff(self.bounds) > 0
        starts = self.bounds[:-1][is_nonempty]
        values = self.hashes.astype(np.uint32) | 1
        multipliers = (
            mix_bits(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(is_nonempty), n_hashes), np.uint8)
        signatures[is_nonempty] = mix_bits(np.array(min_hashes, np.uint64).T)
        return signatures

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute each pair's exact intersection size using bitsets over the shared shingles.

        Only the sets from the lowest ``left`` index to the highest ``right`` index are read.
        """
        offset = left.min()
        bounds = self.bounds[offset : right.max() + 2]
        codes = (
            pa.array(self.hashes[bounds[0] : bounds[-1]])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        bit_index = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        width = is_shared.sum() // 64 + 1
        bitsets = np.zeros((len(bounds) - 1, width), np.uint64)
        bitmasks = (1 << (bit_index & 63)).view(np.uint64)
        np.add.at(
            bitsets.ravel(),
            get_parent_indices(bounds)[shared_mask] * width + (bit_index >> 6),
            bitmasks,
        )
        chunks = chunk_by_weight(np.full(len(left), width), _MAX_WORDS_PER_CHUNK)
        intersections = (
            bitsets[left[chunk] - offset] & bitsets[right[chunk] - offset]
            for chunk in chunks
        )
        return np.concatenate(
            [np.bitwise_count(bits).sum(axis=1, dtype=int) for bits in intersections]
        )


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(Characters(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    bounds = counts_to_bounds(shingle_counts)
    hashes = hash_spans(
        words.hashes,
        starts,
        starts + np.minimum(word_counts, shingle_size).repeat(shingle_counts),
    )
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    distinct_indices = find_run_bounds(hashes, get_parent_indices(bounds))[:-1]
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, bounds))
