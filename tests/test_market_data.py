"""Edge cases of stitching, macro joins and the training set."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import lit

from candlemill.execution import create_local_dataframe
from candlemill.operators.bars import build_bar_series
from candlemill.operators.indicators import add_indicators
from candlemill.operators.macro import (
    forward_filled_returns,
    join_as_of,
    join_exact,
    pivot_returns_by_time,
)
from candlemill.operators.stitch import stitch
from candlemill.operators.training import TrainingSet
from candlemill.schemas import BAR_COLUMNS, FEATURES
from tests.builders import (
    make_candle,
    make_input_df,
    hour,
    make_history_rows,
    collect_rows,
)
from tests.comparison import assert_same_rows


def make_spy_quotes(spark, closes):
    rows = [("SPY", hour(offset), close) for offset, close in closes.items()]
    return create_local_dataframe(
        spark, rows, "ticker string, ts timestamp, close_price double"
    )


def training_set(spark, rows):
    macro_returns = pivot_returns_by_time(make_spy_quotes(spark, {}))
    return TrainingSet.build(
        build_bar_series(make_input_df(spark, "bar_history", rows)), macro_returns
    )


def generate_zigzag_prices(length):
    return [100 + i * 7 % 11 for i in range(length)]


def test_live_candles_supersede_overlapping_and_later_history(spark):
    history = make_input_df(
        spark, "bar_history", make_history_rows("A", [1] * 7, [0, 1, 2, 3, 4, 5, 9])
    )
    payload = json.dumps([make_candle(6, 2), make_candle(4, 2)])
    payloads = make_input_df(spark, "candle_payloads", [(1, "A", hour(6), payload)])
    stitched_df = stitch(history, payloads).rows()
    assert collect_rows(stitched_df, "ts", "origin") == [
        *((hour(offset), "history") for offset in range(4)),
        (hour(4), "live"),
        (hour(6), "live"),
    ]
    assert_same_rows(
        stitch(
            stitched_df.select(*BAR_COLUMNS, lit(0).alias("load_id")), payloads
        ).rows(),
        stitched_df,
    )


def test_failed_fetch_does_not_fall_back_to_older_fetch(spark):
    history = make_input_df(spark, "bar_history", make_history_rows("A", [1, 1]))
    fetches = [
        (9, "A", hour(1), json.dumps([make_candle(0, 2)])),
        (1, "A", hour(2), None),
    ]
    stitched_df = stitch(
        history, make_input_df(spark, "candle_payloads", fetches)
    ).rows()
    assert collect_rows(stitched_df, "origin") == [("history",)] * 2


@pytest.mark.parametrize(
    ("closes", "exact", "as_of"),
    [
        ({1: 100, 2: 150}, [0, 0, 0.5, 0.5, 0.5], [0, 0, 0.5, 0.5, 0.5]),
        ({1.5: 100, 2.5: 150}, [0, 0, 0, 0, 0], [0, 0, 0, 0.5, 0.5]),
        ({}, [0] * 5, [0] * 5),
    ],
)
def test_only_as_of_join_matches_unaligned_quotes(spark, closes, exact, as_of):
    bars = build_bar_series(
        make_input_df(spark, "bar_history", make_history_rows("A", [1] * 5))
    )
    quotes = make_spy_quotes(spark, closes)
    filled_df = add_indicators(
        join_exact(bars, pivot_returns_by_time(quotes)), *forward_filled_returns()
    ).rows()
    for joined_df, expected in [
        (filled_df, exact),
        (join_as_of(bars.rows(), quotes), as_of),
    ]:
        assert collect_rows(joined_df, "spy_return", order=["ts"]) == [
            (value,) for value in expected
        ]


def test_split_excludes_warm_up_and_unlabelled_bars(spark):
    rows = [
        row
        for n in (77, 78, 79, 87)
        for row in make_history_rows(
            str(n), generate_zigzag_prices(n), first_id=n * 100
        )
    ]
    split_counts = training_set(spark, rows).scaled().groupBy("symbol", "split").count()
    assert collect_rows(split_counts, "symbol", "split", "count") == [
        ("79", "test", 1),
        ("79", "train", 1),
        ("87", "test", 2),
        ("87", "train", 8),
    ]


def test_scaler_is_fitted_on_training_rows_only(spark):
    closes = generate_zigzag_prices(177)
    baseline = training_set(spark, make_history_rows("A", closes))
    perturbed = training_set(
        spark,
        make_history_rows("A", closes[:156] + [close * 9 for close in closes[156:]]),
    )
    assert_same_rows(perturbed.scaler, baseline.scaler)
    assert collect_rows(baseline.scaler, "train_rows", "spy_return_deviation") == [
        (85, 1)
    ]


def test_extreme_prices_give_finite_scaled_values(spark):
    closes = generate_zigzag_prices(177)
    closes[100:102] = [1e-300, 1.7e308]
    values = collect_rows(
        training_set(spark, make_history_rows("A", closes)).scaled(), *FEATURES
    )
    assert len(values) == 100 and np.isfinite(values).all()
