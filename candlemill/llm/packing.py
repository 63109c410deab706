"""Pack documents into full training sequences with balanced compute cost.

With cross-document attention masked, a piece (a contiguous span of one document) of n tokens costs
a * n + b * n * n. A sequence with one long piece is therefore slower than an equally full sequence
of many short pieces, and each training step waits for the slowest device. To balance the load,
pieces are assigned longest first to the lowest-cost sequence with enough capacity (Graham, 1969).

Documents are hash-partitioned into pools of a few megabytes, which is the only shuffle. Each pool
is a uniform sample of the corpus, so sources are mixed and balancing each pool balances the whole
dataset. Tasks tokenize and pack one pool at a time. Results are independent of input partitioning.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.arrays import (
    to_list_array,
    counts_to_bounds,
    chunk_by_weight,
    find_run_bounds,
)
from candlemill.llm.cached_tokens import CachedEncoder
from candlemill.llm.tasks import broadcast_model, sanitise_text

# Low bits of a sequence ID that hold its index within the pool; the high bits hold the pool ID.
_SEQUENCE_BITS = 32
# Per-row overhead added to the text size when sizing pools.
_ROW_BYTES = 64
# Pools above this multiple of the target size (from skew or duplicate rows) are packed in chunks.
_OVERSIZE = 4
_POOLS_PER_TASK = 32


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens, with ``end_id`` after each document.

    The default costs model a transformer with hidden size 2,048, where causal attention over n
    tokens costs as much as all other computation on n * n / (12 * hidden size) tokens. A piece that
    fits in no sequence is split across the gaps if ``fills_gaps`` is set, or starts a new sequence.
    """

    capacity: int = 2048
    end_id: int = 1
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (12 * 2048)
    fills_gaps: bool = True
    pool_bytes: int = 4 << 20

    def __post_init__(self):
        if min(self.capacity, self.pool_bytes) < 1:
            raise ValueError("capacity and pool size must be positive")
        if min(self.linear_cost, self.quadratic_cost) < 0:
            raise ValueError("costs can't be negative")

    def cost(self, length: int | Column) -> float | Column:
        """Estimate the training cost of a piece with ``length`` tokens."""
        return (self.linear_cost + self.quadratic_cost * length) * length


class Placement(NamedTuple):
    """A span of ``document`` beginning at ``start``, assigned to ``offset`` in ``sequence``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    config: PackingConfig = PackingConfig(),
    packed: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    Every token belongs to exactly one piece. Each row has the ``doc_id``, the piece's ``start`` and
    ``length`` in the document, the document's token count (``doc_tokens``), the ``sequence_id``,
    the ``offset`` in that sequence, and ``token_ids`` (an array, or little-endian uint32 bytes if
    ``packed``). Pieces are contiguous from offset 0. Sequence IDs are unique, but consecutive only
    within a pool. Unused capacity is less than one sequence per pool.

    Null or empty text yields only the end token. Long documents are split into full sequences and a
    remainder. Duplicate rows and null IDs are packed normally, and equal-length pieces are placed
    in ID order. Other columns are dropped. The tokenizer file is only needed on the driver.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0] or 1
    )
    n_pools = math.ceil(total_bytes / config.pool_bytes)
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_pools // _POOLS_PER_TASK
    )
    pooled_df = texts.withColumn("pool", pmod(xxhash64("doc_id", "text"), lit(n_pools)))
    partitioned_df = pooled_df.repartitionById(
        min(n_tasks, n_pools), col("pool").cast("int")
    )
    encoder = broadcast_model(spark, CachedEncoder(tokenizer_file))

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, runs in groupby(
            _split_by_pool(batches), lambda run: run["pool"][0].as_py()
        ):
            next_id = pool_id << _SEQUENCE_BITS
            for chunk in _parts(runs, _OVERSIZE * config.pool_bytes):
                encoded = encoder.value.encode(chunk["text"])
                pieces = _build_pieces_batch(
                    chunk["doc_id"], encoded, next_id, config, packed
                )
                next_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces
        pa.default_memory_pool().release_unused()

    schema = (
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        f"token_ids {'binary' if packed else 'array<int>'}"
    )
    return partitioned_df.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_pools, schema
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Assemble pieces with array-typed ``token_ids`` into one row per training sequence.

    Each row has ``sequence_id``, ``token_ids``, the pieces' ``doc_ids`` and ``lengths`` for the
    attention mask, ``n_tokens`` and ``cost``. A sequence is padded to capacity unless its length is
    a power of two. Empty input produces no rows.
    """
    piece = struct("offset", "doc_id", "length", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum(config.cost(col("length"))).alias("cost"),
    )
    pad_length = when(
        bit_count("n_tokens") > 1, config.capacity - col("n_tokens")
    ).otherwise(0)
    padding = array_repeat(lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.token_ids"), padding).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        "n_tokens",
        "cost",
    )


def place_documents(
    lengths: Sequence[int], config: PackingConfig
) -> Iterator[Placement]:
    """Bin-pack documents of the given lengths into the fewest sequences that can hold them.

    Pieces are processed in descending length order, so a sequence that fits the current piece fits
    any later one. Two heaps are therefore enough: sequences that fit, ordered by cost, and the
    rest, ordered by remaining capacity.
    """
    capacity = config.capacity
    pending = [
        (-min(capacity, doc_length - start), document, start)
        for document, doc_length in enumerate(lengths)
        for start in range(0, doc_length, capacity)
    ]
    heapq.heapify(pending)
    sequence_lengths = [0] * math.ceil(sum(lengths) / capacity)
    cost_heap = [(0.0, sequence) for sequence in range(len(sequence_lengths))]
    capacity_heap = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = -neg_length
        while capacity_heap and capacity_heap[0][0] + length <= capacity:
            heapq.heappush(cost_heap, heapq.heappop(capacity_heap)[1:])
        if cost_heap:
            cost, sequence = heapq.heappop(cost_heap)
        elif config.fills_gaps:
            used, cost, sequence = heapq.heappop(capacity_heap)
            available = capacity - used
            heapq.heappush(pending, (available - length, document, start + available))
            length = available
        else:
            cost, sequence = 0.0, len(sequence_lengths)
            sequence_lengths.append(0)
        yield Placement(document, start, length, sequence, sequence_lengths[sequence])
        sequence_lengths[sequence] += length
        if sequence_lengths[sequence] < capacity:
            heapq.heappush(
                capacity_heap,
                (sequence_lengths[sequence], cost + config.cost(length), sequence),
            )


def _split_by_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        bounds = find_run_bounds(batch["pool"].to_numpy())
        yield from (batch[start:end] for start, end in pairwise(bounds))


def _parts(runs: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a pool's documents as one batch, or as several if they exceed ``max_bytes``."""
    buffer = []
    for run in runs:
        rows = pa.concat_batches([*buffer, run])
        *full_chunks, remainder = chunk_by_weight(
            pc.binary_length(rows["text"]).to_numpy() + _ROW_BYTES, max_bytes
        )
        yield from (rows[chunk] for chunk in full_chunks)
        buffer = [rows[remainder]]
    yield from buffer


def _build_pieces_batch(
    doc_ids: pa.Array,
    encoded: pa.ListArray,
    first_sequence_id: int,
    config: PackingConfig,
    packed: bool,
) -> pa.RecordBatch:
    bounds = encoded.offsets.to_numpy()
    tokens = np.insert(encoded.values.to_numpy(), bounds[1:], config.end_id)
    lengths = np.diff(bounds) + 1
    placements = sorted(
        place_documents(lengths.tolist(), config), key=lambda p: (p.sequence, p.offset)
    )
    columns = Placement(*np.array(placements, np.int64).T)
    starts = counts_to_bounds(lengths)[columns.document] + columns.start
    pieces = [
        tokens[start : start + n]
        for start, n in zip(starts, columns.length, strict=True)
    ]
    if packed:
        token_ids = pa.array(
            [piece.astype("<u4").tobytes() for piece in pieces], pa.binary()
        )
    else:
        token_ids = to_list_array(
            np.concatenate(pieces), counts_to_bounds(columns.length)
        )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(columns.document),
            "start": columns.start,
            "length": columns.length,
            "doc_tokens": lengths[columns.document].astype(np.int64),
            "sequence_id": first_sequence_id + columns.sequence,
            "offset": columns.offset,
            "token_ids": token_ids,
        }
    )
