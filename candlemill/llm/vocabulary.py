"""Read a byte-level BPE vocabulary from a tokenizer file into flat arrays."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# Bytes that tokenizer files map to their own code points; the rest are mapped from U+0100 upwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, ids of bytes and special tokens, and merges as (left, right, result) ids."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    merges: np.ndarray


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a Hugging Face ``tokenizers`` JSON file; executors don't need access to it.

    Raises ValueError for anything other than plain byte-level BPE, to avoid incorrect encodings.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = config["model"]["vocab"]
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = {byte: byte for byte in _PRINTABLE} | dict(
        enumerate(non_printable, 0x100)
    )
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}

    pairs = (
        rule.split() if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    vocabulary = Vocabulary(
        tokens=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_ids=np.array(
            [
                token_to_id[chr(code)]
                for code in sorted(byte_decoder, key=byte_decoder.get)
            ],
            np.int32,
        ),
        special_ids=special_ids,
        merges=np.array(merges, np.int32).reshape(-1, 3),
    )
    if not _has_ordered_merges(vocabulary):
        raise ValueError(
            f"{path} has merges that rank before the merges that make their parts"
        )
    return vocabulary


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(config["model"].get(option) for option in _MODEL_OPTIONS)
        and not any(
            token.get(name)
            for token in config["added_tokens"]
            for name in _TOKEN_OPTIONS
        )
    )


def _has_ordered_merges(vocabulary: Vocabulary) -> bool:
    """Check that every merge ranks after the merges that produce its inputs.

    This is required to merge all occurrences of a word's best-ranked pair at once.
    """
    ranks = np.arange(len(vocabulary.merges))
    token_ranks = np.full(len(vocabulary.tokens), -1)
    np.maximum.at(token_ranks, vocabulary.merges[:, 2], ranks)
    return bool((token_ranks[vocabulary.merges[:, :2]] < ranks[:, None]).all())
