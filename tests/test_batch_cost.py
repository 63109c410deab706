"""Test that a micro-batch's I/O depends on its input size, not on the number of earlier batches."""

import json
from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest

from candlemill.execution import run_concurrently
from candlemill.plans import streams
from candlemill.settings import FILES_PER_BATCH
from candlemill.sources import tables
from candlemill.sources.tables import Table
from tests.builders import (
    make_candle,
    hour,
    append_stream_file,
    make_history_rows,
    session_settings,
    write_table,
)
from tests.comparison import assert_same_rows, defined

# Compact tables every third batch, so the early and late batches each include two compactions.
BATCHES, MOST_UNMERGED = 14, 2
MARKETS = [f"M{i}" for i in range(20)]


def bars(batch):
    """Return four days of bars: for all markets in the first batch, then for one market only."""
    hours = range(96 * batch, 96 * batch + 96)
    markets = MARKETS[:1] if batch else MARKETS
    return [
        row
        for symbol in markets
        for row in make_history_rows(symbol, [1.0] * 96, hours, hours[0])
    ]


def bars_and_a_late_one(batch):
    return bars(batch) + make_history_rows("M0", [2.0 + batch], [30], 10_000 + batch)


def ticks(batch):
    return [
        (100 * batch + i, symbol, hour(batch), 1.0, 1.0, hour(batch))
        for i, symbol in enumerate(MARKETS)
    ]


def fetches(batch):
    """Return payloads with a day of candles for one market and a re-fetched old candle for a stale one."""
    fetched_at = hour(24 * batch + 23)
    candles = [make_candle(24 * batch + offset, 1 + batch) for offset in range(-1, 24)]
    stale_payload = json.dumps([make_candle(-100, 1 + batch)])
    return [
        (2 * batch, "M0", fetched_at, json.dumps(candles)),
        (2 * batch + 1, "stale", fetched_at, stale_payload),
    ]


def forecasts(batch):
    return [(batch, "M0", hour(96 * batch + 28), hour(96 * batch), 0.4, 0.6)]


FEEDS = {
    "stream_features": {"bar_history": bars},
    "stream_hourly_bars": {"ticks": ticks},
    "stream_open_candles": {"ticks": ticks},
    "stream_stitch": {"candle_payloads": fetches},
    "stream_forecast_outcomes": {
        "bar_history": bars_and_a_late_one,
        "forecasts": forecasts,
    },
}


def rows_in(folders):
    return sum(ds.dataset(folder).count_rows() for folder in folders)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Return each stream's input directory, result and per-batch counts of stored rows read and written."""
    root = tmp_path_factory.mktemp("costs")
    rows_read = Counter()
    original_pruned = Table._pruned

    def prune_and_count_rows(table, scan, partitions):
        output_dir = Path(table.path).parent
        df = original_pruned(table, scan, partitions)
        batch = len(list(output_dir.glob("progress/*/commits/[0-9]*")))
        row_count = df.count()
        rows_read[output_dir.name, batch] += row_count
        return df

    def run_stream(name):
        input_dir = root / "in" / name
        for table, make_batch_rows in FEEDS[name].items():
            for batch in range(BATCHES):
                append_stream_file(input_dir, table, make_batch_rows(batch))
        for table in {"macro_quotes", "bar_history"} - set(FEEDS[name]):
            write_table(input_dir, table, [])
        result = getattr(streams, name)(spark, str(input_dir), str(root / name))
        write_dirs = (
            root.glob(f"{name}/*/write={batch + 1:06d}-*/") for batch in range(BATCHES)
        )
        io_counts = [rows_read[name, batch] for batch in range(BATCHES)], list(
            map(rows_in, write_dirs)
        )
        return name, (str(input_dir), result, io_counts)

    with (
        session_settings(
            spark, {FILES_PER_BATCH: "1", "spark.sql.shuffle.partitions": "1"}
        ),
        patch.object(Table, "_pruned", prune_and_count_rows),
        patch.object(tables, "MOST_UNMERGED", MOST_UNMERGED),
    ):
        return dict(
            run_concurrently(spark, *(partial(run_stream, name) for name in FEEDS))
        )


@pytest.mark.parametrize("name", FEEDS)
def test_batch_io_does_not_grow_over_time(runs, name):
    for row_counts in runs[name][-1]:
        assert 0 < max(row_counts[7:]) <= max(row_counts[1:7]), row_counts


@pytest.mark.parametrize("name", FEEDS)
def test_result_matches_reference_after_compaction(runs, name):
    input_dir, result, _ = runs[name]
    assert_same_rows(result, defined(name, input_dir))


def test_batch_rewrites_state_only_for_affected_markets(runs):
    _, rows_written = runs["stream_features"][-1]
    assert rows_written[1] == 96 + 1
