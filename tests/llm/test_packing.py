import math
import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path
from statistics import pstdev

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import jobs
from candlemill.llm.cached_tokens import CachedEncoder
from candlemill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    place_documents,
)
from candlemill.llm.tables import read_table
from tests.llm.corpora import make_documents, generate_text, with_conflicting_columns

FRAGMENTS = [
    *" \t\n\v\x1c\x85\xa0aZΣİ1.,'",
    "'s",
    "<|endoftext|>",
    "<|END",
    "\U0001f600",
]
FRAGMENTS += ["\N{COMBINING ACUTE ACCENT}", "Word"]


@pytest.fixture(scope="module")
def word_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(word_file):
    tokenizer = Tokenizer.from_file(str(word_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return CachedEncoder(path), Tokenizer.from_file(str(path))


def token_ids_to_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def compute_reference_packing(lengths, config):
    capacity = config.capacity
    pending = [
        (min(capacity, n - offset), doc, offset)
        for doc, n in enumerate(lengths)
        for offset in range(0, n, capacity)
    ]
    sequences = [[] for _ in range(math.ceil(sum(lengths) / capacity))]
    placements = []
    while pending:
        pending.sort(key=lambda piece: (-piece[0], *piece[1:]))
        length, doc, start = pending.pop(0)
        states = [
            (sum(s), sum(map(config.cost, s)), i) for i, s in enumerate(sequences)
        ]
        if candidates := [state for state in states if state[0] + length <= capacity]:
            used_tokens, _, sequence_index = min(
                candidates, key=lambda state: state[1:]
            )
        elif config.fills_gaps:
            used_tokens, _, sequence_index = min(states)
            pending.append(
                (length - (capacity - used_tokens), doc, start + capacity - used_tokens)
            )
            length = capacity - used_tokens
        else:
            used_tokens, sequence_index = 0, len(sequences)
            sequences.append([])
        sequences[sequence_index].append(length)
        placements.append((doc, start, length, sequence_index, used_tokens))
    return placements


def get_validated_sequence_sizes(pieces):
    """Return each sequence's token count, asserting that its pieces are contiguous and non-empty."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    return sizes


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map("".join)
)
def test_cached_encoder_matches_reference_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text, "", text])).to_pylist() == [
        expected,
        [],
        expected,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 80), max_size=40), st.booleans())
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, fills_gaps):
    config = PackingConfig(capacity=32, quadratic_cost=0.25, fills_gaps=fills_gaps)
    assert list(place_documents(lengths, config)) == compute_reference_packing(
        lengths, config
    )


def test_attention_term_balances_sequence_costs():
    rng = random.Random(1)
    attention_config = PackingConfig(quadratic_cost=0.01)
    lengths = [min(1200, 1 + int(rng.lognormvariate(4.5, 1.3))) for _ in range(3000)]

    def compute_cost_stddev(config):
        costs = Counter()
        for piece in place_documents(lengths, config):
            costs[piece.sequence] += attention_config.cost(piece.length)
        return pstdev(costs.values())

    assert compute_cost_stddev(attention_config) < 0.9 * compute_cost_stddev(
        PackingConfig(quadratic_cost=0)
    )


def test_job_packs_every_token_once_with_minimal_padding(spark, sample_dir, ids_of):
    pieces = jobs.packed_pieces(spark, sample_dir).orderBy("start").collect()
    token_ids_by_doc = {
        d.doc_id: ids_of(d.text)
        for d in read_table(spark, sample_dir, "documents").collect()
    }
    doc_offsets = Counter()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(token_ids[piece.start : doc_offsets[piece.doc_id]])
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    sizes = get_validated_sequence_sizes(pieces)
    assert max(sizes.values()) == 2048 and len(sizes) == math.ceil(
        doc_offsets.total() / 2048
    )


def test_pools_are_independent_of_input_partitioning(spark, word_file):
    docs = make_documents(spark, [generate_text(n, n % 90) for n in range(300)])
    config = PackingConfig(capacity=128, pool_bytes=10_000)
    first, second = (
        pack_documents(docs.repartition(n), word_file, config) for n in (1, 7)
    )
    pieces = sorted(first.collect())
    assert pieces == sorted(second.collect())
    sizes = get_validated_sequence_sizes(pieces)
    pools = {sequence_id >> 32 for sequence_id in sizes}
    assert len(pools) > 5 and 128 * len(sizes) - sizes.total() < 128 * len(pools)


def test_handles_edge_case_rows(spark, word_file, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (4, generate_text(1, 100_000)),
    ]
    rows += [(5, "x" * 50_000), *[(6, generate_text(2, 30))] * 2000]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "pool", "start", "length", "token_ids"
    )
    pieces = pack_documents(docs, word_file, PackingConfig(pool_bytes=20_000)).collect()
    assert max(get_validated_sequence_sizes(pieces).values()) == 2048
    actual = Counter(
        (p.doc_id, *token) for p in pieces for token in enumerate(p.token_ids, p.start)
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(ids_of(text))
    )


@pytest.mark.parametrize(("n_words", "padded_to"), [(2, 16), (3, 4), (15, 16)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, word_file, ids_of, n_words, padded_to
):
    texts = ["a " * (n_words - 1), None]
    config = PackingConfig(capacity=16)
    pieces = pack_documents(make_documents(spark, texts), word_file, config)
    (row,) = assemble_sequences(pieces, config, pad_id=7).collect()
    assert row.token_ids == [*ids_of(texts[0]), 1, *[7] * 16][:padded_to]
    assert (row.doc_ids, row.lengths, row.n_tokens) == (
        [0, 1],
        [n_words, 1],
        n_words + 1,
    )
    assert row.cost == pytest.approx(config.cost(n_words) + config.cost(1))
