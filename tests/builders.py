"""Test data builders. All markets, prices and malformed inputs are synthetic."""

import json
import math
import os
import random
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.execution import create_local_dataframe
from candlemill.schemas import INPUT_SCHEMAS, OHLCV
from candlemill.settings import BLOCK_ROWS

# End time of the generated and sample tables, also used as the job run time.
NOW = datetime(2025, 3, 14, tzinfo=timezone.utc)
NAN, INF = math.nan, math.inf

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_OHLCV_TYPES = dict.fromkeys(OHLCV, _NUMBER)
_STEP_TYPE = pa.decimal128(28, 12)
ARROW_SCHEMAS = {
    "ticks": dict(
        tick_id=_ID,
        symbol=_TEXT,
        ts=_TIME,
        price=_NUMBER,
        quantity=_NUMBER,
        received_at=_TIME,
    ),
    "bar_history": dict(load_id=_ID, symbol=_TEXT, ts=_TIME, **_OHLCV_TYPES),
    "history_files": dict(file_id=_ID, symbol=_TEXT, csv_text=_TEXT),
    "candle_payloads": dict(
        fetch_id=_ID, symbol=_TEXT, fetched_at=_TIME, payload=_TEXT
    ),
    "macro_quotes": dict(
        quote_id=_ID, ticker=_TEXT, quote_time=_TEXT, ohlcv=pa.struct(_OHLCV_TYPES)
    ),
    "forecasts": dict(
        forecast_id=_ID,
        symbol=_TEXT,
        ts=_TIME,
        run_ts=_TIME,
        p_down=_NUMBER,
        p_up=_NUMBER,
    ),
    "signal_log": dict(
        entry_id=_ID,
        symbol=_TEXT,
        time_label=_TEXT,
        price=_NUMBER,
        prediction=_TEXT,
        confidence=_NUMBER,
        high_price=_NUMBER,
        low_price=_NUMBER,
    ),
    "markets": dict(symbol=_TEXT, lot_step=_STEP_TYPE, price_tick=_STEP_TYPE),
}


def hour(offset):
    """Return the timestamp ``offset`` hours after ``NOW``."""
    return NOW + timedelta(hours=offset)


def make_candle(offset, close, volume=1.0):
    """Build a payload entry with all OHLC prices set to ``close``."""
    return [int(hour(offset).timestamp() * 1000), close, close, close, close, volume]


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return create_local_dataframe(spark, rows, INPUT_SCHEMAS[table_name])


def make_history_rows(symbol, closes, hour_offsets=None, first_id=0):
    """Build ``bar_history`` rows with all OHLC prices set to the close."""
    hour_offsets = range(len(closes)) if hour_offsets is None else hour_offsets
    return [
        (first_id + i, symbol, hour(offset), close, close, close, close, 1.0)
        for i, (offset, close) in enumerate(zip(hour_offsets, closes))
    ]


def collect_rows(df, *columns, order=None):
    """Collect ``columns`` as tuples with UTC timestamps, sorted by ``order`` or else ``columns``."""
    table = df.orderBy(*(order or columns)).select(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_table(folder, table_name, rows):
    """Write ``rows`` as a Parquet input table."""
    schema = pa.schema(ARROW_SCHEMAS[table_name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, Path(folder, f"{table_name}.parquet"))


def append_stream_file(folder, table_name, rows):
    """Append ``rows`` to a streaming source as a file with the latest modification time."""
    table_dir = folder / f"{table_name}.parquet"
    staging_dir = folder / "staging"
    for directory in (table_dir, staging_dir):
        directory.mkdir(parents=True, exist_ok=True)
    index = len(list(table_dir.iterdir()))
    write_table(staging_dir, table_name, rows)
    os.utime(
        (staging_dir / table_dir.name).rename(table_dir / f"{index}.parquet"),
        (index, index),
    )


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_block_rows(spark, max_rows):
    """Temporarily treat keys with more than ``max_rows`` rows as skewed."""
    return session_settings(spark, {BLOCK_ROWS: str(max_rows)})


def write_dirty_tables(folder, seed=7):
    """Write small, dirty versions of all input tables, heavily skewed towards one market."""
    rng = random.Random(seed)
    bars_by_symbol = {
        "BUSY/USD": _generate_random_walk(rng, 700, 250.0),
        "雲/USD": _generate_random_walk(rng, 260, 0.00042),
        "busy/usd": _generate_random_walk(rng, 150, 61000.0),
        'A,"B" /C': _generate_random_walk(rng, 90, 3.0),
        "": _generate_random_walk(rng, 79, 10.0),
        "NOSLASH": _generate_random_walk(rng, 78, 10.0),
        "FLAT/USD": [(offset, 1.0, 1.0, 1.0, 1.0, 0.0) for offset in range(-120, 0)],
        "ONE/USD": _generate_random_walk(rng, 1, 5.0),
    }
    tables = {
        "bar_history": _generate_dirty_history(rng, bars_by_symbol),
        "history_files": _generate_dirty_files(rng, bars_by_symbol),
        "candle_payloads": _generate_dirty_payloads(rng, bars_by_symbol),
        "macro_quotes": _generate_dirty_quotes(rng),
        "forecasts": _generate_dirty_forecasts(rng, bars_by_symbol),
        "signal_log": _generate_dirty_log(rng, bars_by_symbol),
        "ticks": _generate_dirty_ticks(rng, bars_by_symbol),
    }
    for table_name, rows in tables.items():
        rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=-5)]
        if table_name in ("ticks", "candle_payloads"):
            rows_with_ids += rng.sample(rows_with_ids, 8) + [rows_with_ids[3]] * (
                len(rows_with_ids) // 2
            )
        rng.shuffle(rows_with_ids)
        write_table(folder, table_name, rows_with_ids)
    steps = [
        ("0.003", "0.05"),
        ("7", "1e-9"),
        ("1", "0.01"),
        (None, "0.01"),
        ("0.1", "0"),
    ]
    write_table(
        folder,
        "markets",
        [
            (symbol, *(step and Decimal(step) for step in pair))
            for symbol, pair in zip(bars_by_symbol, steps)
        ],
    )


def _generate_random_walk(rng, length, price):
    bars, drift = [], 0.0
    for offset in range(-length, 0):
        drift = 0.95 * drift + rng.gauss(0, 0.0003)
        close = (
            price if rng.random() < 0.05 else price * (1 + drift + rng.gauss(0, 0.002))
        )
        close = float(f"{close:.6g}")
        high = float(f"{max(price, close) * (1 + rng.random() / 500):.6g}")
        low = float(f"{min(price, close) * (1 - rng.random() / 500):.6g}")
        bars.append((offset, price, high, low, close, float(rng.randrange(50))))
        price = close
    return bars


def _corrupt_values(rng, values):
    values = list(values)
    values[rng.randrange(len(values))] = rng.choice([None, NAN, INF, -INF, -1.0])
    return values


def _generate_dirty_history(rng, bars_by_symbol):
    late_rows = []
    for symbol, bars in bars_by_symbol.items():
        for offset, *values in bars:
            draw = rng.random() if len(bars) > 100 else 1
            if draw < 0.03:
                continue
            if draw < 0.05:
                values[1], values[2] = values[2], values[1]
            yield (symbol, hour(offset), *values)
            if 0.05 < draw < 0.08:
                late_rows.append(
                    (symbol, hour(offset), *values[:4], rng.choice([values[4], 99.0]))
                )
            elif 0.08 < draw < 0.11:
                yield (symbol, hour(offset), *_corrupt_values(rng, values))
            elif 0.11 < draw < 0.13:
                late_rows.append(
                    (symbol, rng.choice([None, hour(offset + 0.5)]), *values)
                )
    yield from late_rows
    yield from [("BUSY/USD", hour(-300), *bars_by_symbol["BUSY/USD"][400][1:])] * 400
    yield ("BUSY/USD", hour(5.25), *bars_by_symbol["BUSY/USD"][-1][1:])
    yield (
        "ONE/USD",
        datetime(1969, 12, 31, 22, 30, 0, 1, timezone.utc),
        5.0,
        5.0,
        5.0,
        5.0,
        -0.0,
    )
    yield ("BROKEN/USD", hour(-1), 0.0, 1.0, 1.0, 1.0, 1.0)


def _generate_dirty_files(rng, bars_by_symbol):
    india_tz = timezone(timedelta(hours=5, minutes=30))
    edge_case_numbers = ["1e2", " 7. ", ".5", "1d", "NaN", "", "0x1", "1,2"]
    invalid_ts_lines = [
        "2025-02-30 00:00:00,1,1,1,1,1,1",
        "2025-03-01 24:00:00,1,1,1,1,1,1",
    ]
    ts_formatters = [
        lambda ts: f"{ts:%Y-%m-%d %H:%M:%S}",
        lambda ts: f" {ts:%Y-%m-%dT%H:%M:%S}Z ",
        lambda ts: ts.astimezone(india_tz).isoformat(" "),
    ]
    for symbol, bars in [*bars_by_symbol.items(), *bars_by_symbol.items()]:
        lines = ["Close,Volume,Low,High,Open,Close,Close"]
        for offset, open_, high, low, close, volume in rng.choices(
            bars, k=min(len(bars), 150)
        ):
            volume = rng.choice([volume] * 9 + edge_case_numbers)
            timestamp = rng.choice(ts_formatters)(hour(offset))
            lines.append(f"{timestamp},{volume},{low},{high},{open_},{close},x")
        lines += ["", lines[0], *invalid_ts_lines]
        prefix = rng.choice(["", "\ufeff", "\ufeff\r\n\n"])
        yield (symbol, prefix + rng.choice(["\n", "\r\n"]).join(lines))
    header = "t,Open,High,Low,Close,Volume"
    for text in (None, "", "\n\n", header, f"{header.lower()}\n1"):
        yield ("BROKEN/USD", text)


def _generate_dirty_payloads(rng, bars_by_symbol):
    bad_payloads = [None, "", "[]", "[[]]", "<html>", '{"code":1}', "[[1,2,3"]
    bad_payloads += ["[null]", "[[1,1,1,1,1,1]]x"]
    for symbol, bars in {
        **bars_by_symbol,
        "FRESH/USD": _generate_random_walk(rng, 100, 8.0),
    }.items():
        if symbol in ("", "NOSLASH"):
            continue
        for _ in range(9 if symbol == "BUSY/USD" else 3):
            end = rng.randrange(-6, 1)
            fetched_bars = [
                bar for bar in bars if end - rng.choice([3, 90, 90]) <= bar[0] < end
            ]
            fetched_bars = fetched_bars[-rng.choice([2, 40, 200]) :]
            candles = [
                [make_candle(offset, 1)[0], *values] for offset, *values in fetched_bars
            ]
            for entry in rng.sample(candles, min(2, len(candles))):
                candles.append(
                    rng.choice([entry[:5], [*entry[:5], 77], [*entry[:5], None]])
                )
                candles.append([entry[0] + 0.5, *entry[1:]])
            yield (
                symbol,
                hour(end - 0.5),
                json.dumps(candles, indent=rng.choice([None, 1])),
            )
        yield (symbol, hour(-9), rng.choice(bad_payloads))
    yield ("busy/usd", hour(0), '[["1741910400000",1,1,1,1,1]]')
    yield ("FLAT/USD", hour(0), "[ ]")
    yield from (("BROKEN/USD", hour(-2), payload) for payload in bad_payloads)


def _generate_dirty_quotes(rng):
    eastern_tz = timezone(timedelta(hours=-5))
    for ticker in ("SPY", "DX-Y.NYB", "spy"):
        for offset, *values in _generate_random_walk(rng, 500, 100.0):
            draw = rng.random()
            quote_time = (
                hour(offset + 2 + (0.5 if draw < 0.2 else 0))
                .astimezone(eastern_tz)
                .isoformat(" ")
            )
            if offset % 24 < 16:
                yield (ticker, quote_time, dict(zip(OHLCV, values)))
            if draw > 0.9:
                yield (
                    ticker,
                    f"{hour(offset):%FT%TZ}",
                    dict(zip(OHLCV, _corrupt_values(rng, values))),
                )
        for quote_time in (
            None,
            "NaT",
            "2025-03-01",
            f"{hour(-729 * 24):%F %T}",
            "2023-03-15 23:59:59",
        ):
            yield (ticker, quote_time, dict.fromkeys(OHLCV, 90.0))
        yield (ticker, f"{hour(-3):%F %T}", None)


def _generate_dirty_forecasts(rng, bars_by_symbol):
    edge_case_probs = [
        (0.44, 0.56),
        (0.56, 0.44),
        (0.9, 0.6),
        (0.5, 0.5),
        (0.0, 1.0),
        (1.0, 0.0),
    ]
    edge_case_probs += [
        (0.42, 0.58),
        (0.57, 0.1),
        (NAN, 0.7),
        (0.2, None),
        (40.0, 60.0),
    ]
    for symbol, bars in bars_by_symbol.items():
        for offset, *_ in [*bars, *rng.choices(bars, k=len(bars) // 8), (3,)]:
            p_up = rng.uniform(0.3, 0.7)
            probs = (
                rng.choice(edge_case_probs) if rng.random() < 0.2 else (1 - p_up, p_up)
            )
            yield (
                symbol,
                hour(offset),
                hour(offset + rng.choice([1, 1.25, 7.5])),
                *probs,
            )
    yield from [("BUSY/USD", hour(-50), hour(-49), 0.3, 0.7)] * 300


def _generate_dirty_log(rng, bars_by_symbol):
    malformed_labels = [
        None,
        "",
        " ",
        '2025-03-01, "by hand"',
        "two\r\nlines\n",
        "back\\slash",
        "#",
    ]
    malformed_labels += [
        "2025-02-30 01:00 AM",
        "2025-03-01 00:10 AM",
        "2025-03-01 01:00 pm",
    ]
    predictions = ["LONG", "SHORT", "NONE"] * 5 + ["long", "LONG ", "", None]
    for symbol, bars in {**bars_by_symbol, "GONE/USD": bars_by_symbol[""]}.items():
        for offset, _, high, low, close, _ in rng.choices(bars, k=len(bars) // 2):
            label = f"{hour(offset + 5.5 + rng.choice([0, 0.25])):%Y-%m-%d %I:%M %p}"
            values = [
                close,
                rng.choice([62.70000076293945, 56.25, 100.0, 101.0]),
                high,
                low,
            ]
            if rng.random() < 0.15:
                label = rng.choice([label, *malformed_labels])
                values = _corrupt_values(rng, values)
            yield (symbol, label, values[0], rng.choice(predictions), *values[1:])


def _generate_dirty_ticks(rng, bars_by_symbol):
    for symbol, bars in {**bars_by_symbol, "FRESH/USD": bars_by_symbol[""]}.items():
        for offset, _, high, low, *_ in bars[-110:]:
            tick_count = (
                300 if (symbol, offset) == ("BUSY/USD", -20) else rng.randrange(6)
            )
            for _ in range(tick_count):
                ts = hour(offset + rng.choice([0, 0.25, rng.random()]))
                delay = rng.choice([0, 0.001, 0.01, 0.5, 1.9, 2, 2.0001, 9])
                values = [
                    rng.uniform(low * 0.999, high * 1.001),
                    rng.randrange(1, 9) / 4,
                ]
                if rng.random() < 0.05:
                    values = _corrupt_values(rng, values)
                event_ts = None if rng.random() < 0.01 else ts
                yield (symbol, event_ts, *values, ts + timedelta(hours=delay))
