"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from candlemill.llm.arrays import chunk_by_weight, find_run_bounds

# Processing takes tens of bytes of working memory per byte of input text.
CHUNK_BYTES = 1 << 20


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of about a million text bytes or list items, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    for chunk in chunk_by_weight(
        length_fn(values).fill_null(0).to_numpy(), CHUNK_BYTES
    ):
        yield values[chunk]


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply ``func`` to chunks of ``column`` as an Arrow UDF; no other column is sent to Python."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(column)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffer, batch]) if buffer else batch
        last_group_start = find_run_bounds(*(batch[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            yield batch[:last_group_start]
        buffer = [batch[last_group_start:]]
    yield from buffer


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size with its code; each Python worker unpickles it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: Any):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
