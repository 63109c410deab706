"""Rolling highs and lows of synthetic prices match a brute-force reference."""

import re

import numpy as np
import pytest

from candlemill.operators.bars import build_bar_series
from candlemill.operators.indicators import add_indicators, fibonacci
from tests.builders import make_input_df, make_history_rows, collect_rows

PRICES = np.random.default_rng(1).uniform(1, 2, 400).tolist()


def compute_fibonacci_levels(spark, periods):
    bars = build_bar_series(
        make_input_df(spark, "bar_history", make_history_rows("A", PRICES))
    )
    return add_indicators(bars, fibonacci(periods)).rows()


@pytest.mark.parametrize("periods", [1, 2, 11, 72])
def test_rolling_extremes_cover_exact_lookback_window(spark, periods):
    windows = np.lib.stride_tricks.sliding_window_view(PRICES, periods)
    expected = [(None, None)] * (periods - 1) + [
        (max(window), min(window)) for window in windows
    ]
    assert (
        collect_rows(
            compute_fibonacci_levels(spark, periods),
            "rolling_high",
            "rolling_low",
            order=["ts"],
        )
        == expected
    )


def test_window_frames_are_smaller_than_lookback_period(spark, capsys):
    compute_fibonacci_levels(spark, 72).explain()
    assert set(
        re.findall(r"RowFrame, -(\d+), currentrow", capsys.readouterr().out)
    ) == {"7"}
