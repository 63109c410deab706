"""Byte-level BPE encoding and decoding, with token ids that match the tokenizers library.

The symbols of a batch's distinct words are stored in one flat array. Each vectorised pass merges
the lowest-ranked pair in every word, and looks up new pair ranks by binary search in the sorted
pair keys. Finished words are removed. There is no shuffle; only the vocabulary is broadcast.

A word takes one pass per distinct merge, so very long words are first split where no merge crosses.
"""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from candlemill.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_bounds,
    flatten_bytes,
    get_parent_indices,
    concat_ranges,
    find_run_bounds,
)
from candlemill.llm.frames import with_struct_fields
from candlemill.llm.pretokens import PreTokenizer
from candlemill.llm.tasks import apply_in_chunks, broadcast_model, sanitise_text
from candlemill.llm.vocabulary import Vocabulary

_NO_MERGE = np.iinfo(np.int32).max
# Long-word threshold and spacing of candidate split points, in bytes. Neither affects token ids.
_LONG_WORD, _CUT_SPACING = 512, 8


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's full ``text`` into a ``token_ids`` column.

    No tokens are added, and there is no truncation or padding. A special token's string within a
    text is encoded as that token. Null or empty text yields no ids. Rows are encoded independently,
    so duplicates are kept and other columns, including ids, don't affect the result.
    """
    codec = broadcast_model(docs_df.sparkSession, Codec(vocabulary))
    token_ids = apply_in_chunks(
        lambda texts: codec.value.encode(texts), "array<int>", sanitise_text()
    )
    return with_struct_fields(
        docs_df, struct(token_ids.alias("token_ids")), ["token_ids"]
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8,
    such as at the end of a truncated list, is replaced with U+FFFD.
    """
    codec = broadcast_model(df.sparkSession, Codec(vocabulary))
    decoded = apply_in_chunks(
        lambda id_lists: codec.value.decode(id_lists), "string", col("token_ids")
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two.

    With ``packed``, ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the
    format that training jobs memory-map.
    """
    codec = broadcast_model(docs_df.sparkSession, Codec(vocabulary))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        decoded = codec.value.decode(ids)
        return to_struct_array(
            token_ids=_pack_token_ids(ids) if packed else ids, decoded=decoded
        )

    return_type = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    result = apply_in_chunks(encode_and_decode, return_type, sanitise_text())
    return with_struct_fields(docs_df, result, ["token_ids", "decoded"])


class Codec:
    """Encodes and decodes one batch inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.splitter = PreTokenizer(vocabulary.special_ids)
        self._byte_ids = vocabulary.byte_ids
        self._special = pa.array(vocabulary.special_ids.keys(), pa.large_binary())
        self._special_ids = np.array(list(vocabulary.special_ids.values()), np.int32)
        self._merged_ids = vocabulary.merges[:, 2].copy()
        # The last entries are sentinels for out-of-vocabulary ids and pairs.
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._sizes = np.array(list(map(len, vocabulary.tokens)), np.int32)
        keys = _pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token ids."""
        words = self.splitter.split(texts)
        ids, bounds = self.encode_words(words.distinct)
        counts = np.diff(bounds)[words.order]
        return to_list_array(
            ids[concat_ranges(bounds[words.order], counts)],
            counts_to_bounds(counts)[words.bounds],
        )

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pre-tokens, returning a flat array of ids and each word's bounds."""
        symbols, word_bounds = self._first_symbols(words)
        lengths = np.diff(word_bounds)
        is_long = lengths > _LONG_WORD
        if not is_long.any():
            return self._merged(symbols, word_bounds)
        positions = concat_ranges(word_bounds[:-1][is_long], lengths[is_long])
        splits = self._safe_cuts(symbols[positions], counts_to_bounds(lengths[is_long]))
        segment_bounds = np.union1d(word_bounds, positions[splits])
        ids, bounds = self._merged(symbols, segment_bounds)
        return ids, bounds[np.searchsorted(segment_bounds, word_bounds)]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_bounds = flatten_bytes(tokens)
        bounds = token_bounds[
            counts_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())

    def _first_symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte or special token) and each word's bounds."""
        data, bounds = flatten_bytes(words)
        symbols = self._byte_ids[data]
        counts = np.diff(bounds)
        special_idx = pc.index_in(words, self._special).fill_null(-1).to_numpy()
        special_words = np.flatnonzero(special_idx >= 0)
        symbols[bounds[special_words]] = self._special_ids[special_idx[special_words]]
        counts[special_words] = 1
        return symbols[concat_ranges(bounds[:-1], counts)], counts_to_bounds(counts)

    def _merged(
        self, symbols: np.ndarray, word_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply BPE merges and return the ids and each word's bounds; mutates ``symbols``."""
        word_idx = get_parent_indices(word_bounds)
        ranks = self._ranks(symbols, word_idx, np.arange(len(symbols)))
        finished = [(word_idx[:0], symbols[:0])]
        while len(symbols):
            bounds = find_run_bounds(word_idx)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((word_idx[~is_active], symbols[~is_active]))

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self._merged_ids[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_idx = word_idx[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, word_idx, stale_idx)

        word_idx, ids = map(np.concatenate, zip(*finished, strict=True))
        counts = np.bincount(word_idx, minlength=len(word_bounds) - 1)
        return ids[np.argsort(word_idx, kind="stable")], counts_to_bounds(counts)

    def _safe_cuts(self, symbols: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        """Find split points at which encoding a word's segments separately gives the same ids.

        This holds if and only if the two tokens adjacent to each split also stay separate when
        encoded as a pair. Failed splits are dropped and the joined segments retried. A failure can
        propagate along a run like "aaaa", so later attempts also drop the splits that follow it.
        """
        bounds = np.union1d(word_bounds, np.arange(0, len(symbols), _CUT_SPACING))
        first_ids, last_ids = np.zeros((2, len(symbols) + 1), np.int32)
        stale_idx = np.arange(len(bounds) - 1)
        for attempt in count():
            starts = bounds[stale_idx]
            ends = bounds[stale_idx + 1]
            ids, id_bounds = self._merged_between(symbols, starts, ends)
            first_ids[starts], last_ids[ends] = (
                ids[id_bounds[:-1]],
                ids[id_bounds[1:] - 1],
            )

            splits = np.setdiff1d(np.union1d(starts, ends), word_bounds)
            left_sizes = self._sizes[last_ids[splits]]
            right_sizes = self._sizes[first_ids[splits]]
            ids, id_bounds = self._merged_between(
                symbols, splits - left_sizes, splits + right_sizes
            )
            failed = np.searchsorted(
                bounds, splits[ids[id_bounds[:-1]] != last_ids[splits]]
            )
            if not len(failed):
                return bounds[:-1]
            drop_until = np.zeros(len(bounds), np.int64)
            drop_until[failed] = failed + 8**attempt
            should_drop = np.maximum.accumulate(drop_until) > np.arange(len(bounds))
            dropped_splits = np.setdiff1d(bounds[should_drop], word_bounds)
            bounds = np.setdiff1d(bounds, dropped_splits)
            stale_idx = np.unique(np.searchsorted(bounds, dropped_splits)) - 1

    def _merged_between(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return self._merged(
            symbols[concat_ranges(starts, ends - starts)],
            counts_to_bounds(ends - starts),
        )

    def _ranks(
        self, symbols: np.ndarray, word_idx: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs that start at ``left_idx``."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[left_idx], symbols[right_idx])
        key_idx = np.searchsorted(self._pair_keys, keys)
        can_merge = (
            (self._pair_keys[key_idx] == keys)
            & (word_idx[left_idx] == word_idx[right_idx])
            & (right_idx > left_idx)
        )
        return np.where(can_merge, self._pair_ranks[key_idx], _NO_MERGE)


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in "aaaa", starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]
