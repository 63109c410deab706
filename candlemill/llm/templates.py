"""Convert texts to hashed token windows, in both literal and template form.

In a template, numbers, names and units are typed slots: "Mary Ann walks 5 km" and "Tom walks twenty
two miles" are both ``<name> walks <number> <unit>``. Matching ignores case and punctuation. Any
capitalised word that isn't a common sentence starter is treated as a name. The word lists are
English; in other languages, digits, capitalised words, symbols and metric abbreviations still
become slots.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_bounds,
    mix_bits,
    get_parent_indices,
    concat_ranges,
)
from candlemill.llm.words import (
    Characters,
    Words,
    is_letter_or_mark,
    split_on_whitespace,
    hash_spans,
)

WINDOWS_SCHEMA = """array<struct<
    key long, width int, first long, last long, n_tokens long, start long, end long,
    slots array<struct<place long, is_name boolean, value long>>, is_template boolean
>>"""
FINGERPRINT_COLUMNS = ("item_hash", "template", "pattern")

# Spelled-out numbers.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
hundred thousand million billion dozen"""
# Units of length, area, mass, volume, time, speed, currency and proportion, with aliases after a
# slash. Each also has a plural in "s". Forms under three letters must follow a number.
_UNITS = """millimetre/millimeter/mm centimetre/centimeter/cm metre/meter/m kilometre/kilometer/km
inch/inches foot/feet/ft yard/yd mile/mi acre hectare milligram/mg gram/g kilogram/kg ounce/oz
pound/lb ton/tonne millilitre/milliliter/ml litre/liter/l cup pint quart gallon/gal second/sec
minute/min hour/hr/h day week month year mph kph cent dollar/usd/$ euro/eur/€ rupee yen percent/%
degree/°"""
# Gendered pronouns vary with the name, so they are all normalised to the same token.
_PRONOUNS = "he she him her his hers himself herself"
# Common sentence starters, which aren't treated as names when capitalised.
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute did do does during
each every find for from given how i if in is it its let of on so solve suppose that the their then
there these they this to we what when where which while who why with you"""

_SKIPPED, _LETTER, _DIGIT, _POINT, _SYMBOL, _IDEOGRAPH = range(6)
_WORD, _SHORT_UNIT, _NUMBER, _NAME, _UNIT = range(5)
# A window made up almost entirely of slots would match any list of names or numbers.
_MIN_PLAIN_WORDS = 2


class WindowBloomFilter(NamedTuple):
    """A Bloom filter of window keys, where each key sets three bits in one 64-bit word."""

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership; False means it is definitely absent."""
        words = self.words.take((keys >> 32).view(np.int64) & (len(self.words) - 1))
        bits = [words >> (keys >> shift & 63) for shift in (0, 6, 12)]
        return (bits[0] & bits[1] & bits[2] & 1).astype(bool)


class _SymbolStream(NamedTuple):
    """A sequence of symbols, where symbol i spans tokens ``cuts[i]`` to ``cuts[i + 1]``."""

    symbols: np.ndarray
    kinds: np.ndarray
    cuts: np.ndarray


class Canonicaliser:
    """Tokenises batches of texts and computes their fingerprints and hashed windows."""

    def __init__(self):
        lexicon = {
            **{word: (_WORD, word) for word in _SENTENCE_STARTERS.split()},
            **{word: (_WORD, "he") for word in _PRONOUNS.split()},
            **{word: (_NUMBER, word) for word in _NUMBER_WORDS.split()},
        }
        for spellings in (unit.split("/") for unit in _UNITS.split()):
            for form in spellings:
                kind = _SHORT_UNIT if form.isalpha() and len(form) < 3 else _UNIT
                lexicon[form] = lexicon[form + "s"] = kind, spellings[0]
        kinds, canonical_forms = zip(*lexicon.values(), strict=True)
        self._known = pa.array(_hash_words(list(lexicon)))
        self._kinds = np.array(kinds, np.uint8)
        self._meanings = _hash_words(canonical_forms)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return hashes of each full text, its template and its pattern of repeated slot values."""
        characters = Characters(texts)
        tokens, kinds, values = self._tokens(characters)
        _, stream = _build_symbol_streams(characters, tokens, kinds, values)
        bounds = np.searchsorted(stream.cuts, tokens.bounds)
        value_hashes = hash_spans(values, stream.cuts[:-1], stream.cuts[1:])
        slots = np.flatnonzero(stream.kinds != _WORD)
        slot_keys = value_hashes[slots] + get_parent_indices(bounds)[slots].astype(
            np.uint64
        )
        _, first_indices, inverse = np.unique(
            slot_keys, return_index=True, return_inverse=True
        )
        repeat_offsets = np.zeros(len(value_hashes), np.uint64)
        repeat_offsets[slots] = slots - slots[first_indices[inverse]]
        template_hash = hash_spans(stream.symbols, bounds[:-1], bounds[1:])
        pattern_hash = hash_spans(repeat_offsets, bounds[:-1], bounds[1:])
        literal_hash = hash_spans(tokens.hashes, tokens.bounds[:-1], tokens.bounds[1:])
        hashes = (
            mix_bits(mix_bits(literal_hash) + template_hash) + pattern_hash,
            template_hash,
            pattern_hash,
        )
        return to_struct_array(
            **dict(zip(FINGERPRINT_COLUMNS, map(_to_signed, hashes), strict=True))
        )

    def item_windows(self, texts: pa.Array, width: int) -> pa.Array:
        """Return all windows of ``width`` symbols; a shorter text forms a single window."""

        def is_max_width(
            keys: np.ndarray, size: int, n_symbols: np.ndarray
        ) -> np.ndarray:
            return (size == width) | (n_symbols == size)

        return self._windows(texts, range(1, width + 1), is_max_width)

    def matching_windows(
        self, texts: pa.Array, widths: Sequence[int], bloom_filter: WindowBloomFilter
    ) -> pa.Array:
        """Return the windows of the given widths that pass the Bloom filter."""
        return self._windows(
            texts, widths, lambda keys, *_: bloom_filter.may_hold(keys)
        )

    def _windows(
        self, texts: pa.Array, widths: Sequence[int], predicate: Callable
    ) -> pa.Array:
        characters = Characters(texts)
        tokens, kinds, values = self._tokens(characters)
        row_chunks, window_chunks = [], []
        for is_template, stream in enumerate(
            _build_symbol_streams(characters, tokens, kinds, values)
        ):
            bounds = np.searchsorted(stream.cuts, tokens.bounds)
            slots = np.flatnonzero(stream.kinds != _WORD)
            for width in widths:
                counts = np.maximum(np.diff(bounds) - width + 1, 0)
                starts = concat_ranges(bounds[:-1], counts)
                row = get_parent_indices(counts_to_bounds(counts))
                keys = hash_spans(stream.symbols, starts, starts + width) + np.uint64(
                    is_template
                )
                selected = np.flatnonzero(predicate(keys, width, np.diff(bounds)[row]))
                low, high = np.searchsorted(
                    slots, [starts[selected], starts[selected] + width]
                )
                has_min_words = width - (high - low) >= min(_MIN_PLAIN_WORDS, width)
                selected = selected[has_min_words]
                low = low[has_min_words]
                high = high[has_min_words]
                starts, row = starts[selected], row[selected]

                window_slots = slots[concat_ranges(low, high - low)]
                value_hashes = hash_spans(
                    values, stream.cuts[window_slots], stream.cuts[window_slots + 1]
                )
                slot_structs = to_struct_array(
                    place=stream.cuts[window_slots]
                    - np.repeat(tokens.bounds[row], high - low),
                    is_name=stream.kinds[window_slots] == _NAME,
                    value=_to_signed(value_hashes),
                )
                first = stream.cuts[starts]
                last = stream.cuts[starts + width] - 1
                windows = to_struct_array(
                    key=_to_signed(keys[selected]),
                    width=np.full(len(starts), width, np.int32),
                    first=first - tokens.bounds[row],
                    last=last - tokens.bounds[row],
                    n_tokens=np.diff(tokens.bounds)[row],
                    start=tokens.starts[first] - characters.bounds[row],
                    end=tokens.ends[last] - characters.bounds[row],
                    slots=to_list_array(slot_structs, counts_to_bounds(high - low)),
                    is_template=np.full(len(starts), is_template, bool),
                )
                row_chunks.append(row)
                window_chunks.append(windows)
        row = np.concatenate(row_chunks)
        sorted_windows = pa.concat_arrays(window_chunks).take(
            np.argsort(row, kind="stable")
        )
        return to_list_array(
            sorted_windows, counts_to_bounds(np.bincount(row, minlength=len(texts)))
        )

    def _tokens(self, characters: Characters) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the tokens, their kinds and the hashes of their canonical forms."""
        classes = characters.map(_classify_character, np.uint8)
        separators = np.flatnonzero(classes == _POINT)
        in_number = (classes[separators - 1] == _DIGIT) & (
            classes[separators + 1] == _DIGIT
        )
        classes[separators] = np.where(in_number, _DIGIT, _SKIPPED)
        # Alternate the class by position so that each symbol or ideograph becomes its own token.
        standalone = np.flatnonzero(classes >= _SYMBOL)
        run_classes = classes.copy()
        run_classes[standalone] = _SYMBOL + standalone % 2
        tokens = Words(characters, run_classes)

        is_upper = characters.map(str.isupper)
        kinds = np.full(len(tokens.starts), _WORD, np.uint8)
        kinds[is_upper[tokens.starts] & ~is_upper[tokens.starts + 1]] = _NAME
        kinds[classes[tokens.starts] == _DIGIT] = _NUMBER
        kinds[classes[tokens.starts] == _SYMBOL] = _UNIT
        lexicon_ids = pc.index_in(tokens.hashes, self._known).fill_null(-1).to_numpy()
        hits = np.flatnonzero(lexicon_ids >= 0)
        values = tokens.hashes.copy()
        kinds[hits], values[hits] = (
            self._kinds[lexicon_ids[hits]],
            self._meanings[lexicon_ids[hits]],
        )

        short_units = np.flatnonzero(kinds == _SHORT_UNIT)
        follows_number = (kinds[short_units - 1] == _NUMBER) & ~np.isin(
            short_units, tokens.bounds
        )
        kinds[short_units] = np.where(follows_number, _UNIT, _WORD)
        return tokens, kinds, values


def _build_symbol_streams(
    characters: Characters, tokens: Words, kinds: np.ndarray, values: np.ndarray
) -> Iterator[_SymbolStream]:
    """Yield the literal stream, then the template, where "Mary Ann" or "twenty-two" is one slot."""
    yield _SymbolStream(
        tokens.hashes, np.full_like(kinds, _WORD), np.arange(len(kinds) + 1)
    )

    same_kind = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != _WORD))
    gap = tokens.ends[same_kind]
    should_merge = (tokens.starts[same_kind + 1] == gap + 1) & np.isin(
        characters.points[gap], list(b" -")
    )
    symbol_bounds = np.delete(np.arange(len(kinds) + 1), same_kind[should_merge] + 1)
    kinds = kinds[symbol_bounds[:-1]]
    symbols = values[symbol_bounds[:-1]]
    symbols[kinds != _WORD] = mix_bits(kinds[kinds != _WORD].astype(np.uint64))
    yield _SymbolStream(symbols, kinds, symbol_bounds)


def _classify_character(character: str) -> int:
    if is_letter_or_mark(character):
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    if character.isnumeric():
        return _DIGIT
    if character in "%°" or unicodedata.category(character) == "Sc":
        return _SYMBOL
    return _POINT if character in ".,/:" else _SKIPPED


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return split_on_whitespace(Characters(words)).hashes


def _to_signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)
