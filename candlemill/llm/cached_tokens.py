"""Encode text with any Hugging Face ``tokenizers`` file, caching token ids per distinct word."""

import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from candlemill.llm.arrays import to_list_array

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CACHE_BYTES = 64 << 20
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,]?)")
# Probe inputs that detect which fast paths are safe for a tokenizer.
_SPACING_PROBE = (
    " It's 12 3,  a\tB.\r\n\ncafé \N{COMBINING ACUTE ACCENT}x ' s \v! ?\f- "
)
_PLAIN_PROBES = ("a", "The", "unheardOF.", "Yes,", string.ascii_letters)


class CachedEncoder:
    """Encodes batches of texts on a worker, caching the token ids of each word.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, so
    most of the work becomes cache lookups. Other tokenizers encode whole texts. Frequent words
    appear early in any corpus, so a full cache stops accepting entries rather than evicting them.
    """

    def __init__(self, tokenizer_file: str | Path):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._endings = {suffix: self._whole(suffix) for suffix in ("", ".", ",")}
        per_word_ids = [
            token_id
            for word in _SPACING_PROBE.split()
            for token_id in self._whole(word)
        ]
        self._drops_spaces = per_word_ids == self._whole(_SPACING_PROBE)
        self._only_lowers = all(
            self._plain(word) == self._whole(word) for word in _PLAIN_PROBES
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids without adding special tokens. Texts must not be null."""
        if not self._drops_spaces:
            return pa.array(map(self._whole, texts.to_pylist()), _TOKEN_IDS_TYPE)
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._looked_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _looked_up(self, words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        encode = self._plain if self._only_lowers else self._whole
        new_ids = pa.array(
            [encode(word) for word in new_words.to_numpy(False)], _TOKEN_IDS_TYPE
        )
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _plain(self, word: str) -> list[int]:
        """Encode a word, calling the model directly for ASCII letters (five times as fast)."""
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return self._whole(word)
        tokens = self._tokenizer.model.tokenize(match[1].lower())
        return [token.id for token in tokens] + self._endings[match[2]]

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
