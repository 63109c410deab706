"""Streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import size
from candlemill.plans import streams
from candlemill.schemas import INPUT_SCHEMAS
from candlemill.settings import FILES_PER_BATCH
from candlemill.sources.inputs import read_input, stream_input
from candlemill.sources.tables import OutputFolder
from candlemill.streaming.ticks import HourlyBars, OpenCandles
from tests.builders import (
    override_block_rows,
    hour,
    collect_rows,
    session_settings,
    write_table,
)
from tests.comparison import assert_same_rows, defined

ANY_ORDER = None


def land_micro_batches(source_dir, landing_dir, sort_keys, cuts=(0.3, 0.35, 0.9, 1)):
    """Write the streamed tables in micro-batches ordered by ``sort_keys``, yielding after each batch."""
    tables = {}
    landing_dir.mkdir()
    for name in INPUT_SCHEMAS:
        source_path = Path(source_dir, f"{name}.parquet")
        target_path = landing_dir / f"{name}.parquet"
        if name not in sort_keys:
            target_path.symlink_to(source_path)
            continue
        target_path.mkdir()
        table = pq.read_table(source_path)
        shuffled = table.take(random.Random(11).sample(range(len(table)), len(table)))
        tables[name] = (
            shuffled if sort_keys[name] is ANY_ORDER else table.sort_by(sort_keys[name])
        )
    for batch_id, (start, end) in enumerate(zip((0, *cuts), cuts)):
        for name, table in tables.items():
            batch = table[int(start * len(table)) : int(end * len(table))]
            pq.write_table(batch, landing_dir / "incoming")
            (landing_dir / "incoming").rename(
                landing_dir / f"{name}.parquet" / f"part-{batch_id}.parquet"
            )
        yield batch_id


@pytest.mark.parametrize("cuts", [(1,), (0.25, 0.5, 0.75, 1)])
def test_future_dated_tick_does_not_finalize_hourly_bars(spark, tmp_path, cuts):
    events = [
        ("A", 0.1, 0.1),
        ("B", 9.5, 0.2),
        ("A", 0.5, 0.6),
        ("A", 1.5, 1.5),
        ("A", 0.9, 2.8),
    ]
    events += [("A", 0.2, 3), ("A", 2.5, 3.5), ("A", 4.2, 4.2)]
    ticks = [
        (i, symbol, hour(ts), 1.0, 1.0, hour(received_at))
        for i, (symbol, ts, received_at) in enumerate(events)
    ]
    write_table(tmp_path, "ticks", ticks)
    output = OutputFolder(spark, tmp_path / "out")
    for _ in land_micro_batches(
        tmp_path, tmp_path / "in", {"ticks": "received_at"}, cuts
    ):
        finalized_df = streams.stream_hourly_bars(
            spark, str(tmp_path / "in"), output.root
        )
    assert collect_rows(finalized_df, "ts", "tick_count") == [
        (hour(0), 3),
        (hour(1), 1),
    ]
    pending = collect_rows(HourlyBars(output).pending(), "ts", "tick_count")
    assert pending == [(hour(2), 1), (hour(4), 1), (hour(9), 1)]
    assert collect_rows(
        output.table("set_aside_ticks").read(), "tick_id", "reason"
    ) == [(5, "too_late")]


def test_backlog_is_processed_in_bounded_micro_batches(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "in"
    output = OutputFolder(spark, tmp_path / "out")
    for batch_id in land_micro_batches(
        odd_dir, landing_dir, {"candle_payloads": "fetch_id"}
    ):
        os.utime(
            landing_dir / "candle_payloads.parquet" / f"part-{batch_id}.parquet",
            (batch_id, batch_id),
        )
    with session_settings(spark, {FILES_PER_BATCH: "1"}):
        candles_df = streams.stream_closed_candles(spark, str(landing_dir), output.root)
    assert len(output.table("closed_candles").versions()) == 4
    assert_same_rows(candles_df, defined("stream_closed_candles", odd_dir))


def test_running_query_ingests_new_files(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "in"
    job = OpenCandles(OutputFolder(spark, tmp_path / "out"))
    batches = land_micro_batches(
        odd_dir, landing_dir, {"ticks": "received_at"}, (0.99, 1)
    )
    next(batches)
    query = job.start(
        stream_input(spark, str(landing_dir), "ticks"), {"processingTime": "0 seconds"}
    )
    try:
        query.processAllAvailable()
        next(batches)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), defined("stream_open_candles", odd_dir))


def test_feature_state_is_bounded_and_no_load_is_lost(spark, odd_dir, tmp_path):
    output = OutputFolder(spark, tmp_path / "out")
    with override_block_rows(spark, 90):
        for _ in land_micro_batches(
            odd_dir, tmp_path / "in", {"bar_history": "load_id"}, (0.1, 1)
        ):
            features_df = streams.stream_features(
                spark, str(tmp_path / "in"), output.root
            )
    assert_same_rows(features_df, defined("stream_features", odd_dir))
    assert max(
        collect_rows(output.table("feature_state", ["symbol"]).read(), size("bars"))
    ) == (71,)
    rejected_count = output.table("set_aside_loads").read().count()
    assert (
        features_df.count() + rejected_count
        == read_input(spark, odd_dir, "bar_history").count()
    )
