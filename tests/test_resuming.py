"""Inference resumed from a checkpoint matches a recomputation over the full history."""

import json
from unittest.mock import patch

import pytest

from candlemill.execution import materialize
from candlemill.operators import features, resuming
from candlemill.operators.bars import get_latest_bars
from candlemill.operators.macro import pivot_returns_by_time
from candlemill.operators.resuming import FeatureInputs
from candlemill.operators.stitch import build_stitched_series
from candlemill.rules import TradingRules
from candlemill.schemas import OHLCV
from candlemill.sources.quotes import LOOKBACK_DAYS, macro_quotes
from tests.builders import (
    NOW,
    override_block_rows,
    make_candle,
    make_input_df,
    hour,
    make_history_rows,
    write_table,
)
from tests.comparison import assert_same_rows

CLOSES = [100 + i * i % 17 for i in range(500)]
LOOKBACK_START_HOUR = -24 * LOOKBACK_DAYS
STALE_START_HOURS = {
    "stale": -999,
    "restated": -1999,
    "filled": -2999,
    "ancient": LOOKBACK_START_HOUR - 80,
}
HOURS_BY_SYMBOL = {
    symbol: range(start, start + 90) for symbol, start in STALE_START_HOURS.items()
}
HOURS_BY_SYMBOL |= dict.fromkeys(
    ["plain", "corrected", "refetched", "unfetched"], range(-500, 0)
)
HISTORY = [
    row
    for i, symbol in enumerate(HOURS_BY_SYMBOL)
    for row in make_history_rows(symbol, CLOSES, HOURS_BY_SYMBOL[symbol], 500 * i)
]
QUOTE_CLOSES = [
    (LOOKBACK_START_HOUR + 1, 9),
    (LOOKBACK_START_HOUR + 5, 8),
    (-2990, 10),
    (-1990, 11),
    (-990, 13),
    (-400, 12),
]
RECENT_BARS = 14 * 24


def make_quote_rows(*closes_by_hour):
    rows = [
        (ticker, *quote) for quote in closes_by_hour for ticker in ("SPY", "DX-Y.NYB")
    ]
    return [
        (quote_id, ticker, f"{hour(offset):%F %T}", dict.fromkeys(OHLCV, close))
        for quote_id, (ticker, offset, close) in enumerate(rows)
    ]


def make_input_dfs(spark, history, candles_by_symbol, quote_closes):
    fetches = [
        (i, symbol, NOW, json.dumps(candles_by_symbol[symbol]))
        for i, symbol in enumerate(candles_by_symbol)
    ]
    tables = {
        "bar_history": history,
        "candle_payloads": fetches,
        "macro_quotes": make_quote_rows(*quote_closes),
    }
    return [make_input_df(spark, name, rows) for name, rows in tables.items()]


@pytest.fixture(scope="module", params=[90, 1000])
def point(request, spark):
    input_dfs = make_input_dfs(
        spark, HISTORY, {"unfetched": [make_candle(-420, 70)]}, QUOTE_CLOSES
    )
    with override_block_rows(spark, request.param):
        yield materialize(
            FeatureInputs(*input_dfs, NOW).training_set_and_point(TradingRules())[1]
        )


def check_inference_and_count_bars(input_dfs, checkpoint, run_time):
    """Check inference against a full recomputation and return each symbol's bar count in its last pass."""
    with patch.object(
        resuming, "continue_features", wraps=resuming.continue_features
    ) as spy:
        latest_df = FeatureInputs(*input_dfs, run_time).newest_features(checkpoint)
    history_df, payloads_df, raw_quotes_df = input_dfs
    macro = pivot_returns_by_time(macro_quotes(raw_quotes_df, run_time))
    recomputed_df = features.add_features(
        build_stitched_series(history_df, payloads_df), macro
    ).rows()
    assert_same_rows(
        latest_df, get_latest_bars(recomputed_df, 1).select(latest_df.columns)
    )
    count_dfs = (
        call.args[1].rows().groupBy("symbol").count() for call in spy.call_args_list
    )
    return dict(row for df in count_dfs for row in df.collect())


def test_old_bars_are_reprocessed_only_when_changed(spark, point):
    new_rows = make_history_rows("corrected", [7], [-400], 9000) + make_history_rows(
        "new", CLOSES[:3], None, 9001
    )
    candles_by_symbol = {
        "plain": [make_candle(-1, 90), make_candle(0, 95)],
        "refetched": [make_candle(-450, 80)],
    }
    counts = check_inference_and_count_bars(
        make_input_dfs(spark, HISTORY + new_rows, candles_by_symbol, QUOTE_CLOSES),
        point,
        NOW,
    )
    reprocessed_counts = {"corrected": 500, "refetched": 51, "unfetched": 500}
    assert counts == {"plain": RECENT_BARS + 1, "new": 3, **reprocessed_counts}


@pytest.mark.parametrize("point", [1000], indirect=True)
@pytest.mark.parametrize(
    ("quoted", "run_time", "reopened"),
    [
        ([(-1990, 15)], NOW, {"restated", "stale"}),
        ([(-2950, 10)], NOW, {"filled"}),
        ([(-3, 20)], hour(2), {"ancient"}),
    ],
    ids=["restated, and so the next return", "filled in late", "grown too old"],
)
def test_quote_changes_reprocess_only_affected_markets(
    spark, point, quoted, run_time, reopened
):
    counts = check_inference_and_count_bars(
        make_input_dfs(spark, HISTORY, {}, QUOTE_CLOSES + quoted), point, run_time
    )
    assert (
        counts["plain"] == RECENT_BARS and counts.keys() & STALE_START_HOURS == reopened
    )
