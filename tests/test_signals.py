"""Boundary cases for decisions, orders, alerts and trade outcomes."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from candlemill.execution import create_local_dataframe
from candlemill.functions.decisions import (
    BUY,
    SELL,
    NO_TRADE_LOW_CONFIDENCE,
    NO_TRADE_TREND_FILTER,
)
from candlemill.operators.chains import select_non_overlapping_trades
from candlemill.operators.signals import decide, build_trades
from tests.builders import override_block_rows, hour, collect_rows


def compute_signals(spark, rows):
    schema = (
        "symbol string, p_up double, p_down double, close_price double, ema_200 double"
    )
    constant_columns = {"ts": lit(hour(-1)), "run_ts": lit(hour(0)), "atr_14": lit(4.0)}
    return decide(
        create_local_dataframe(spark, rows, schema).withColumns(constant_columns)
    )


def test_signals_match_decision_table(spark):
    cases = {
        (0.56, 0.44, 100, 100): (1, 0.56, BUY),
        (0.44, 0.56, 100, 100): (0, 0.56, SELL),
        (0.7, 0.3, 100, 100 + 1e-11): (1, 0.7, BUY),
        (0.7, 0.3, 99, 100): (-1, 0.7, NO_TRADE_TREND_FILTER),
        (0.3, 0.7, 101, 100): (-1, 0.7, NO_TRADE_TREND_FILTER),
        (0.6, 0.9, 99, 100): (-1, 0.6, NO_TRADE_TREND_FILTER),
        (0.45, 0.55, 99, 100): (-1, 0.55, NO_TRADE_LOW_CONFIDENCE),
    }
    signals_df = compute_signals(
        spark, [(str(i), *case) for i, case in enumerate(cases)]
    )
    actual = collect_rows(
        signals_df, "prediction", "confidence", "direction", order=["symbol"]
    )
    assert actual == list(cases.values())


def test_short_trade_price_levels(spark):
    trades_df = build_trades(compute_signals(spark, [("A", 0.4, 0.6, 100, 101)]))
    [actual] = collect_rows(
        trades_df, "entry_price", "take_profit", "stop_loss", "win_prob"
    )
    assert actual == pytest.approx((102, 99, 100.5, 0.51))


@pytest.mark.parametrize("block", [7, 1000])
def test_non_overlapping_trades_match_sequential_reference(spark, block):
    rng = random.Random(5)
    exit_hours = [i + rng.choice([0.5, 1, 2, 3, 3, 20]) for i in range(240)] + [
        None
    ] * 30
    rows = [
        ("A", hour(i), 1, "stop", exit_hour and hour(exit_hour))
        for i, exit_hour in enumerate(exit_hours)
    ]
    schema = (
        "symbol string, ts timestamp, prediction int, outcome string, exit_ts timestamp"
    )
    entry_hours = [0]
    while exit_hours[entry_hours[-1]]:
        entry_hours.append(math.ceil(exit_hours[entry_hours[-1]]))
    with override_block_rows(spark, block):
        trades_df = select_non_overlapping_trades(
            create_local_dataframe(spark, rows, schema)
        )
    entry_pairs = zip(entry_hours, [*entry_hours[1:], len(exit_hours)])
    assert collect_rows(trades_df, "trade_no", "ts", "skipped_signals") == [
        (trade_no, hour(entry), next_entry - entry - 1)
        for trade_no, (entry, next_entry) in enumerate(entry_pairs, 1)
    ]
