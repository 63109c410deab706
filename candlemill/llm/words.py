"""Split batches of texts into words and hash them, without creating a Python object per word."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import counts_to_bounds, mix_bits, find_run_bounds

_HASH_BASE = 0x9E3779B97F4A7C15


class Characters:
    """The code points and bounds of a batch of texts, with a newline appended to each text."""

    def __init__(self, texts: pa.Array | Sequence[str]):
        texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        self.points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.bounds = counts_to_bounds([len(text) + 1 for text in texts])
        self._present = np.flatnonzero(np.bincount(self.points))

    def map(self, func: Callable[[str], int], dtype: type = bool) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup_table[self._present] = [
            func(chr(code_point)) for code_point in self._present
        ]
        return lookup_table.take(self.points)

    def lowered(self) -> np.ndarray:
        """Return the lowercased code points, exactly one per input character."""
        return self.map(lambda character: ord(character.lower()[0]), np.uint32)


class Words:
    """Word spans, defined as runs of characters with the same non-zero class.

    ``starts`` and ``ends`` are character offsets, ``hashes`` are case-insensitive, and ``bounds``
    delimits the words of each text.
    """

    def __init__(self, characters: Characters, classes: np.ndarray):
        run_bounds = find_run_bounds(classes)
        is_word = classes[run_bounds[:-1]] != 0
        self.starts = run_bounds[:-1][is_word]
        self.ends = run_bounds[1:][is_word]
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self.hashes = hash_spans(characters.lowered(), self.starts, self.ends)


def is_letter_or_mark(character: str) -> bool:
    """Return whether the character is a letter or a combining mark (an accent or vowel sign)."""
    return unicodedata.category(character)[0] in "LM"


def split_on_whitespace(characters: Characters) -> Words:
    """Return whitespace-delimited words, keeping their punctuation."""
    return Words(characters, ~characters.map(str.isspace))


def extract_alphanumeric_words(characters: Characters) -> Words:
    """Return the runs of letters and digits."""
    return Words(
        characters,
        characters.map(lambda char: char.isdigit() or is_letter_or_mark(char)),
    )


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each ``values[start:end]``.

    Uses a polynomial hash computed from prefix sums, so the cost doesn't grow with span length.
    """
    size = len(values)
    powers = np.full(size + 1, _HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.multiply(values, powers[:-1], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix_bits(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - starts]
        * pow(_HASH_BASE, -size, 1 << 64)
    )
