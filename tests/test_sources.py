"""Parsing of raw inputs. All files and payloads, including malformed ones, are synthetic."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col

from candlemill.execution import create_local_dataframe
from candlemill.functions.numbers import format_fixed_point
from candlemill.functions.times import (
    format_time_label,
    parse_instant,
    parse_time_label,
)
from candlemill.sources.candles import (
    decode_candles,
    get_failed_fetches,
    get_rejected_candles,
)
from candlemill.sources.quotes import macro_quotes, get_rejected_quotes
from tests.builders import (
    NAN,
    make_candle,
    make_input_df,
    hour,
    collect_rows,
    session_settings,
)


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def evaluate_expression(spark, values, data_type, expression):
    df = create_local_dataframe(
        spark, list(enumerate(values)), f"at int, x {data_type}"
    )
    return [
        row[0]
        for row in collect_rows(df.withColumn("y", expression), "y", order=["at"])
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_parsed_strictly(spark, zone):
    expected = {
        "2024-01-02 09:30:00-05:00": utc(2024, 1, 2, 14, 30),
        " 2024-01-02T09:30:00Z ": utc(2024, 1, 2, 9, 30),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-02-29 00:00:00+05:30": utc(2024, 2, 28, 18, 30),
        "2024-01-01 00:00:00-00:30": utc(2024, 1, 1, 0, 30),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-01-02 24:00:00", "2024-01-02 09:30:60"]
        ),
        **dict.fromkeys(
            ["2024-01-02", "2024-01-02 09:30:00\n", "2024-01-02 09:30:00.5", "", None]
        ),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, expected, "string", parse_instant("x")
        ) == list(expected.values())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_labels_round_trip(spark, zone):
    labels = {
        utc(2025, 3, 13, 18, 45): "2025-03-14 12:15 AM",
        utc(2025, 3, 13, 6, 30): "2025-03-13 12:00 PM",
        utc(2026, 4, 29, 17, 19): "2026-04-29 10:49 PM",
        utc(2025, 3, 8, 21, 0): "2025-03-09 02:30 AM",
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, labels, "timestamp", format_time_label("x")
        ) == [*labels.values()]
        parsed = evaluate_expression(
            spark, labels.values(), "string", parse_time_label(col("x"))
        )
        assert parsed == [*labels]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_fixed_point_formatting_matches_python(spark, places):
    values = [
        2.675,
        0.005,
        0.5,
        1.5,
        2.5,
        0.125,
        1234567.895,
        *(n / 200 for n in range(900)),
    ]
    values += [1e15 + 0.125, -1e15 - 1.875, 1e15 + 2.5, 2.0**60]
    formatted = evaluate_expression(
        spark, values, "double", format_fixed_point(col("x"), places)
    )
    assert formatted == [f"{value:.{places}f}" for value in values]


def test_fetch_fails_unless_payload_is_array_of_numeric_arrays(spark):
    candle = "[0,1,1,1,1,1]"
    invalid_payloads = [
        None,
        "",
        "null",
        "{}",
        candle,
        f"[{candle},]",
        f"[{candle},null]",
        f"[{candle}] x",
    ]
    invalid_payloads += [f'[{candle},["1"]]', f"[{candle},[NaN]]", f"[{candle},[01]]"]
    invalid_payloads += [f"[{candle},[[1]]]", f"[{candle}"]
    valid_payloads = [
        "[]",
        "[[]]",
        f" [ {candle} ,\n[null, -1.5E+3] ]\r\n",
        f"[{','.join([candle] * 50_000)}]",
    ]
    rows = [
        (i, "A", hour(0), payload)
        for i, payload in enumerate(invalid_payloads + valid_payloads)
    ]
    payloads_df = make_input_df(spark, "candle_payloads", rows * 2)
    assert collect_rows(get_failed_fetches(payloads_df), "fetch_id") == [
        (i,) for i in range(len(invalid_payloads))
    ]
    assert decode_candles(payloads_df).count() == 2


def test_invalid_candles_are_rejected_individually(spark):
    candles = [
        make_candle(-1, 5),
        make_candle(-2, 1),
        make_candle(-2, 2),
        make_candle(-2, 0),
        make_candle(-3, 1)[:5],
    ]
    candles += [
        [epoch_ms, 1, 1, 1, 1, 1] for epoch_ms in (-1, 0.5, 253402300800000, 1e300)
    ]
    payloads_df = make_input_df(
        spark, "candle_payloads", [(1, "A", hour(-1), json.dumps(candles))]
    )
    assert collect_rows(
        decode_candles(payloads_df), "ts", "close_price", "is_closed"
    ) == [
        (hour(-2), 2, True),
        (hour(-1), 5, False),
    ]
    reasons = collect_rows(
        get_rejected_candles(payloads_df), "reason", order=["candle_no"]
    )
    assert reasons == [("bad_open_price",), ("wrong_length",), *[("bad_time",)] * 4]


def test_quote_cleaning_respects_tickers_and_lookback(spark):
    def make_prices(close):
        return {"open_price": NAN, "close_price": close}

    rows = [
        (1, "GOLD", "2025-03-13 00:00:00", make_prices(1.0)),
        (2, "GOLD", "2025-03-12 19:00:00-05:00", make_prices(2.0)),
        (3, "GOLD", "2025-03-13 00:00:00", make_prices(0.0)),
        (4, "GOLD", "2025-03-12 23:59:59", make_prices(1.0)),
        (5, "GOLD", "2025-03-14 00:00:00", make_prices(1.0)),
        (6, "GOLD", "soon", make_prices(1.0)),
        (7, "GOLD ", "2025-03-13 05:00:00", None),
    ]
    raw_df = make_input_df(spark, "macro_quotes", rows)
    quotes_df = macro_quotes(raw_df, hour(0), ["GOLD"], lookback_days=1)
    assert collect_rows(quotes_df, "ts", "open_price", "close_price") == [
        (hour(-24), None, 2)
    ]
    assert collect_rows(
        get_rejected_quotes(raw_df, ["GOLD"]), "quote_id", "reason"
    ) == [
        (3, "bad_close_price"),
        (6, "bad_time"),
    ]
