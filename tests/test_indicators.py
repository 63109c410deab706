"""Test indicators against hand-computed values and check their invariants."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from candlemill.operators import indicators
from candlemill.operators.bars import build_bar_series
from candlemill.operators.indicators import (
    IS_CONTEXT,
    add_indicators,
    count_context_rows,
    state_columns,
)
from candlemill.operators.series import Series
from candlemill.operators.smoothing import IS_BLOCK_START, ExponentialAverage, smooth
from candlemill.schemas import BAR_COLUMNS, POSITION
from tests.builders import (
    override_block_rows,
    make_input_df,
    hour,
    make_history_rows,
    collect_rows,
)
from tests.comparison import assert_same_rows

HIGH = [11, 13, 12, 12, 15, 14, 10, 12]
LOW = [9, 11, 10, 10, 13, 12, 8, 9]
CLOSE = [10, 12, 11, 11, 14, 13, 9, 10]
VOLUME = [100, 200, 150, 50, 300, 100, 400, 250]
EXPECTED_VALUES = {
    "change": [None, 0.2, -0.083333, 0, 0.272727, -0.071429, -0.307692, 0.111111],
    "true_range": [2, 3, 2, 2, 4, 2, 5, 3],
    "atr_3": [None, None, 2.333333, 2.333333, 2.666667, 2.666667, 3.666667, 3.333333],
    "rolling_high": [None, None, 13, 13, 15, 15, 15, 14],
    "rolling_low": [None, None, 9, 10, 10, 10, 8, 8],
    "fib_support": [None, None, 10.528, 11.146, 11.91, 11.91, 10.674, 10.292],
    "obv": [100, 300, 150, 150, 450, 350, -50, 200],
    "ema_3": [10, 11, 11, 11, 12.5, 12.75, 10.875, 10.4375],
    "rsi_3": [None, None, None, 66.666667, 86.666667, 66.666667, 27.956989, 40.838852],
    "macd": [None, None, 0, 0, 0.5, 0.25, -0.541667, -0.326389],
    "macd_histogram": [None, None, None, 0, 0.166667, -0.027778, -0.273148, -0.019290],
    "future_close": [11, 11, 14, 13, 9, 10, None, None],
    "target": [1, 0, 1, 1, 0, 0, 0, 0],
}
RESULT_COLUMNS = [
    "ema_200",
    "atr_14",
    "dist_to_golden_pocket",
    "obv",
    "rsi_14",
    "macd_histogram",
]


def default_indicators():
    return [
        indicators.ema(200),
        indicators.atr(),
        indicators.fibonacci(),
        indicators.obv(),
        indicators.rsi(),
        indicators.macd(),
    ]


def compute_indicators(spark, rows, selected_indicators=None):
    series = build_bar_series(make_input_df(spark, "bar_history", rows))
    return add_indicators(series, *(selected_indicators or default_indicators())).rows()


def generate_noisy_sine_prices(length, seed=1):
    rng = random.Random(seed)
    return [100 + 10 * math.sin(i / 9) + rng.random() for i in range(length)]


@pytest.mark.parametrize("block", [4, 1000])
def test_matches_hand_computed_values(spark, block):
    indexed_bars = enumerate(zip(CLOSE, HIGH, LOW, CLOSE, VOLUME))
    selected_indicators = [
        indicators.rate_of_change("change"),
        indicators.atr(3),
        indicators.fibonacci(3),
        indicators.obv(),
        indicators.ema(3),
        indicators.rsi(3),
        indicators.macd(2, 3, 2),
        indicators.forward_label(2),
    ]
    with override_block_rows(spark, block):
        df = compute_indicators(
            spark,
            [(i, "A", hour(i), *bar) for i, bar in indexed_bars],
            selected_indicators,
        )
        table = df.orderBy("ts").toArrow()
    for name, expected in EXPECTED_VALUES.items():
        assert table[name].to_pylist() == pytest.approx(expected, abs=1e-6), name


def test_periods_count_bars_across_gaps(spark):
    df = compute_indicators(
        spark,
        make_history_rows("A", [1, 2, 3], [0, 1, 9]),
        [indicators.rate_of_change("change")],
    )
    assert collect_rows(df, "change", order=["ts"]) == [(None,), (1.0,), (0.5,)]


def test_forward_label_threshold_is_exclusive(spark):
    closes = [1000, 1000 * 1.001, math.nextafter(1000 * 1.001 * 1.001, math.inf)]
    df = compute_indicators(
        spark, make_history_rows("A", closes), [indicators.forward_label(1)]
    )
    assert collect_rows(df, "target", order=["ts"]) == [(0,), (1,), (0,)]


def test_constant_price_gives_exact_values(spark):
    last_row = (
        compute_indicators(spark, make_history_rows("A", [0.1] * 300))
        .orderBy(desc("ts"))
        .first()
    )
    assert (
        last_row.ema_200,
        last_row.macd,
        last_row.macd_histogram,
        last_row.rsi_14,
    ) == (0.1, 0, 0, None)


def test_rsi_does_not_underflow_over_long_flat_period(spark):
    df = compute_indicators(
        spark, make_history_rows("A", [1] + [2] * 12_000), [indicators.rsi()]
    )
    assert set(collect_rows(df.where(col(POSITION) >= 14), "rsi_14")) == {(100,)}


@pytest.mark.parametrize("block", [16, 5000, 200_000])
def test_rsi_stays_constant_until_close_changes(spark, block):
    closes = [10] * 15 + [24, 20] + [20] * 12_000 + [19]
    with override_block_rows(spark, block):
        df = compute_indicators(
            spark, make_history_rows("A", closes), [indicators.rsi()]
        )
        values = df.orderBy("ts").toArrow()["rsi_14"].to_pylist()
    # A gain of 14 followed by a loss of 4 gives an average gain of 13/14 and average loss of 4/14.
    assert values[14:] == pytest.approx(
        [None, 100] + [100 * 13 / 17] * 12_001 + [0], abs=1e-9
    )


def test_rsi_resumes_within_long_flat_period(spark):
    rsi = indicators.rsi()
    full_df = compute_indicators(
        spark, make_history_rows("A", [10, 13, 12] + [12] * 12_000), [rsi]
    )
    is_context = col(POSITION) < 12_000
    state_exprs = (
        when(is_context, col(name)).alias(name) for name in state_columns(rsi)
    )
    tail_df = full_df.where(col(POSITION) >= 12_000 - count_context_rows(rsi))
    input_df = tail_df.select(
        "symbol", "ts", "close_price", is_context.alias(IS_CONTEXT), *state_exprs
    )
    resumed_df = add_indicators(Series.of(input_df), rsi, resume=True).rows()
    assert resumed_df.toArrow()["rsi_14"].to_pylist() == pytest.approx([75] * 3)


def test_results_are_independent_of_future_bars_and_other_symbols(spark):
    closes = generate_noisy_sine_prices(260)
    isolated_df = compute_indicators(spark, make_history_rows("B", closes[:200]))
    combined_rows = (
        make_history_rows("A", [1e300, 1e-300] * 40, first_id=1000)
        + make_history_rows("B", closes)[::-1]
    )
    filtered_df = compute_indicators(spark, combined_rows).where(
        (col("symbol") == "B") & (col(POSITION) < 200)
    )
    assert collect_rows(filtered_df, "ts", *RESULT_COLUMNS) == collect_rows(
        isolated_df, "ts", *RESULT_COLUMNS
    )


@pytest.mark.parametrize("block", [80, 1000])
def test_resuming_at_any_position_matches_full_run(spark, block):
    resume_positions = [0, 1, 13, 14, 25, 30, 34, 71, 72, 150]
    rows = [
        row
        for position in resume_positions
        for row in make_history_rows(
            str(position), generate_noisy_sine_prices(250), first_id=position * 1000
        )
    ]
    full_df = compute_indicators(spark, rows).cache()
    resume_position = col("symbol").cast("int")
    is_context = col(POSITION) < resume_position
    state_exprs = (
        when(is_context, col(name)).alias(name)
        for name in state_columns(*default_indicators())
    )
    input_df = full_df.where(
        col(POSITION) >= resume_position - count_context_rows(*default_indicators())
    ).select(*BAR_COLUMNS, *state_exprs, is_context.alias(IS_CONTEXT))
    with override_block_rows(spark, block):
        resumed_df = add_indicators(
            Series.of(input_df), *default_indicators(), resume=True
        ).rows()
    assert_same_rows(
        resumed_df.select("symbol", "ts", *RESULT_COLUMNS),
        full_df.where(~is_context).select("symbol", "ts", *RESULT_COLUMNS),
    )
    full_df.unpersist()


def test_indicator_allows_multiple_periods_only_with_distinct_columns(spark):
    rows = make_history_rows("A", generate_noisy_sine_prices(60))
    with override_block_rows(spark, 20):
        multi_period_df = compute_indicators(
            spark, rows, [indicators.rsi(7), indicators.rsi(14)]
        )
    assert_same_rows(
        multi_period_df.select("ts", "rsi_14"),
        compute_indicators(spark, rows).select("ts", "rsi_14"),
    )
    with pytest.raises(ValueError, match="same columns"):
        compute_indicators(spark, rows, [indicators.macd(), indicators.macd(5, 35, 5)])


def test_rejects_block_smaller_than_window(spark):
    with override_block_rows(spark, 50), pytest.raises(ValueError, match="blockRows"):
        compute_indicators(
            spark,
            make_history_rows("A", generate_noisy_sine_prices(120)),
            [indicators.fibonacci()],
        )


@settings(deadline=None)
@given(
    series=st.lists(
        st.lists(st.floats(1e-6, 1e9), min_size=1, max_size=60), min_size=1
    ),
    warmup=st.integers(1, 10),
    alpha=st.floats(0.005, 1),
    batch_rows=st.integers(1, 50),
)
def test_smoothing_scan_matches_reference_recurrence(series, warmup, alpha, batch_rows):
    expected = []
    for values in series:
        for count, value in enumerate(values, start=1):
            if count <= warmup:
                expected.append(sum(values[:count]) / count)
            else:
                expected.append((1 - alpha) * expected[-1] + alpha * value)
    positions = np.concatenate([np.arange(len(values)) for values in series])
    inputs = np.concatenate(series)
    table = pa.table({"x": inputs, POSITION: positions, IS_BLOCK_START: positions == 0})
    batches = smooth(
        table.to_batches(batch_rows),
        [ExponentialAverage("y", "x", alpha, warmup)],
        ["x"],
    )
    atol = 1e-15 * max(map(max, series))
    np.testing.assert_allclose(
        pa.Table.from_batches(batches)["y"], expected, 1e-11, atol
    )
