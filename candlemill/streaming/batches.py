"""Exactly-once micro-batch processing on versioned tables.

Batch *n* reads its tables as they were before version *n + 1*, and writes that version. If Spark
replays the batch after a restart, it sees the same state, and already committed writes are
skipped. State is stored in tables rather than per-key state objects, so a skewed symbol, such as
one with a third of a batch's rows, is split across tasks like any other large key.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import short_lived_scratch
from candlemill.sources.tables import ListingCache, OutputFolder

# Arguments for DataStreamWriter.trigger. Pass {"processingTime": "1 minute"} to keep running.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], Any],
    output: OutputFolder,
    checkpoint_name: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its table version.

    Version 0 is reserved for the initial snapshot.
    """
    listing_cache = ListingCache()

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(output.spark), listing_cache.for_batch():
            process_batch(batch, batch_id + 1)

    writer = stream.writeStream.foreachBatch(run_batch)
    checkpointed_writer = writer.option(
        "checkpointLocation", output.path(f"progress/{checkpoint_name}")
    )
    return checkpointed_writer.trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to finish; if one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
