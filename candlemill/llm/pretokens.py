r"""Split texts into pre-tokens, the spans within which a byte-level tokenizer applies merges.

The splits match the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Splitting is
vectorised over a whole batch by comparing the classes of adjacent characters.
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from candlemill.llm.arrays import flatten_bytes, concat_ranges

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CLASS_MEMBERS = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens; text ``i`` is ``distinct[order[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    order: np.ndarray
    bounds: np.ndarray


class PreTokenizer:
    """Splits texts into pre-tokens, treating each special token as a single pre-token."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)

    def split(self, texts: pa.Array) -> PreTokens:
        """Split ``texts`` into pre-tokens. The array must not contain nulls."""
        data, text_bounds = flatten_bytes(texts)
        raw = data.tobytes()
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        special_matches = (
            self._special.finditer(raw, *span) for span in pairwise(text_bounds)
        )
        spans = np.array(
            [match.span() for matches in special_matches for match in matches], int
        )
        starts, ends = np.searchsorted(byte_offsets, spans.reshape(-1, 2)).T

        is_boundary = np.zeros(len(byte_offsets), bool)
        is_boundary[
            np.concatenate([np.searchsorted(byte_offsets, text_bounds), starts, ends])
        ] = True
        is_split = _cuts(code_points, self._classify(code_points), is_boundary)
        is_split[concat_ranges(starts + 1, ends - starts - 1)] = False

        split_offsets = byte_offsets[is_split]
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(raw)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        bounds = np.searchsorted(split_offsets, text_bounds)
        return PreTokens(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]):
            self._classes[code_point] = _classify_character(chr(code_point))
        return self._classes.take(code_points)


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for member, char_class in _CLASS_MEMBERS.items()
        if len(split(member + character)) == 1
    )
    return next(matches, _SPACE)


def _cuts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of split positions, with an entry before each character and after the last."""
    is_split = is_boundary.copy()
    is_space = classes == _SPACE
    # Split off the last whitespace character before a word; attach it to the word if it is a space.
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_split[:-2] |= is_last_space
    is_split[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_split[starts + 1] = False
        is_split[starts + 1 + len(suffix)] = True
    return is_split
