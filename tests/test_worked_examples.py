"""Compare reports for one small synthetic market with hand-calculated values.

Market A/X closes at 100 for 14 hours and then at 102, 104, 104, 100, 100, 100, 100 and 108. Each
bar has open = close, high = close + 1 and low = close - 1, so the first average true range is 2.
"""

import json
import math
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from candlemill.execution import run_concurrently, create_local_dataframe
from candlemill.operators import profiles
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.training import TrainingSet, fit_scaler, is_train
from candlemill.plans.catalog import all_jobs
from candlemill.schemas import FEATURES
from tests.builders import make_candle, hour, collect_rows, write_table

CLOSES = [100] * 14 + [102, 104, 104, 100, 100, 100, 100, 108]
A, DAY = "A/X", date(2025, 3, 13)


def timestamp_at(offset):
    """Return the timestamp ``offset`` hours into the day before the run."""
    return hour(offset - 24)


def compute_trend(closes):
    ema = closes[0]
    for close in closes:
        ema += (close - ema) * 2 / 201
    return ema


TABLES = {
    "bar_history": [
        (0, A, timestamp_at(3), 7, 7, 7, 7, 1),
        *(
            (1 + i, A, timestamp_at(i), close, close + 1, close - 1, close, 1)
            for i, close in enumerate(CLOSES)
        ),
        (50, A, timestamp_at(5), 0, 0, 0, 0, 1),
    ],
    "candle_payloads": [
        (1, A, timestamp_at(23.5), json.dumps([make_candle(-1, 110)])),
        (2, A, timestamp_at(23.9), json.dumps([make_candle(-1, 135)])),
    ],
    "forecasts": [
        (1, A, timestamp_at(13), timestamp_at(14), 0.25, 0.75),
        (2, A, timestamp_at(14), timestamp_at(15), 0.4385, 0.5615),
        (3, A, timestamp_at(15), timestamp_at(16), 0.65, 0.35),
        (4, A, timestamp_at(21), timestamp_at(22), 0.25, 0.75),
    ],
    "ticks": [
        (2, A, timestamp_at(0), 99.5, 0.25, timestamp_at(1)),
        *[(1, A, timestamp_at(0), 105, 0.125, timestamp_at(1))] * 2,
        (3, A, timestamp_at(0.5), 101, 0.125, timestamp_at(9)),
        (4, A, timestamp_at(22), 50, 1, timestamp_at(22)),
    ],
    "signal_log": [
        (1, A, "2025-03-13 02:40 PM", 100, "LONG", 60, 1, 1),
        (2, A, "2025-03-13 03:40 PM", 80, "SHORT", 60, 1, 1),
        (3, A, "2025-03-13 06:40 PM", 90, "long", 60, 1, 1),
    ],
    "macro_quotes": [
        (i, "SPY", f"{timestamp_at(i):%F %T}", {"close_price": 3.0 * CLOSES[i]})
        for i in range(13, 18)
    ],
    "markets": [(A, Decimal("0.1"), Decimal("0.01"))],
}

# Job name -> (row filter, expected values of each matching row's leading columns).
EXPECTED = {
    "hourly_bars": (
        "true",
        [
            (A, timestamp_at(0), 105, 105, 99.5, 101, 0.5, 3),
            (A, timestamp_at(22), 50, 50, 50, 50, 1, 1),
        ],
    ),
    "hour_encoding": (
        "hour_of_day IN (2, 18)",
        [(A, timestamp_at(2), 2, 0.5, 0.75**0.5), (A, timestamp_at(18), 18, -1, 0)],
    ),
    "multi_interval_bars": (
        "open_price > 100 OR interval_hours = 24",
        [
            (A, 4, timestamp_at(16), 104, 105, 99, 100, 4, 4, True),
            (A, 24, timestamp_at(0), 100, 109, 99, 108, 22, 22, False),
        ],
    ),
    "tick_bar_reconciliation": (
        "true",
        [
            (A, timestamp_at(0), 3, True, 1, 0.01, 0.5),
            (A, timestamp_at(22), 1, False, None, None, None),
        ],
    ),
    "point_in_time_replay": (
        "fetch_id = 1",
        [
            (
                1,
                A,
                True,
                23,
                timestamp_at(23),
                110,
                compute_trend([*CLOSES, 110]),
                (10 * 2 + 3 + 3 + 5 + 9) / 14,
            )
        ],
    ),
    "strongest_signals": (
        "close_price = 102",
        [(timestamp_at(14), 1, 1, A, timestamp_at(14), 102, 0.5615, 1)],
    ),
    "log_records": (
        "price = 102",
        [
            (
                A,
                timestamp_at(14),
                timestamp_at(15),
                "2025-03-13 08:30 PM",
                102,
                "LONG",
                56.1,
            )
        ],
    ),
    "pullback_fills": (
        "true",
        [
            (A, timestamp_at(13), 1, 99, "filled", timestamp_at(17), 4),
            (A, timestamp_at(14), 1, 102 - 29 / 28, "filled", timestamp_at(17), 3),
            (A, timestamp_at(21), 1, 108 - 40 / 28, "pending", None, None),
        ],
    ),
    "open_exposure": (
        "true",
        [
            (timestamp_at(13), 1, 0, 1, 1, 100),
            (timestamp_at(14), 1, 1, 1, 1, 100),
            (timestamp_at(15), 0, 1, 0, 0, 0),
            (timestamp_at(21), 1, 0, 1, 1, 100),
        ],
    ),
    "win_prob_audit": (
        "true",
        [(1, 11, 1, 1, 1, 0.477275, 1, 1), (1, 15, 2, 1, 1, 0.6375, 1, 1)],
    ),
    "strategy_backtest": (
        "setting_name = 'default'",
        [("default", A, 3, 2, 0, 1, 0, 0, 0, 1 * 1 + 0.9 * 1.02, 0)],
    ),
    "paper_equity_curve": ("true", [("X", DAY, 1, 0.9 * 108, 0, 1.918, 1.918, 0)]),
    "log_forward_test": (
        "true",
        [(A, "LONG", 1, 1, 1, 1, 0.04), (A, "SHORT", 1, 1, 0, 0, -0.3)],
    ),
    "forecast_calibration": (
        "true",
        [
            (7, 1, 1, 0.35, 1, 0.65**2),
            (11, 1, 0, 0.5615, 0, 0.5615**2),
            (15, 1, 0, 0.75, 0, 0.75**2),
        ],
    ),
    "threshold_sweep": (
        "threshold_pct = 60",
        [(60, False, 1, 1, 0, 0, 2 / 3), (60, True, 1, 0, 0, 0, 1 / 3)],
    ),
    "chart_series": (
        "true",
        [
            (A, 0, 1, 100, "up", 50),
            (A, 1, 2, 80, "down", 130),
            (A, 2, 3, 90, None, None),
        ],
    ),
    "bar_quality_report": ("true", [(A, 24, 1, 1, 22, 3, 1, 0, 0, 0)]),
    "bar_gap_report": (
        "true",
        [(A, timestamp_at(21), timestamp_at(23), 1, True, 0.25)],
    ),
    "stitch_audit": (
        "true",
        [(A, "ok", timestamp_at(23), 1, 22, 0, 0, 0, timestamp_at(23), False)],
    ),
    "candle_revisions": ("true", [(A, timestamp_at(23), 2, 1, False, 110, 135, 1, 1)]),
    "run_cadence_report": (
        "true",
        [(A, 3, timestamp_at(55 / 6), timestamp_at(79 / 6), 60, 120, 120, 180, 2)],
    ),
    "label_balance": ("true", [(A, date(2025, 3, 1), 16, 4, 11, 1, 0.25)]),
    "hourly_liquidity_profile": ("hour_of_day = 15", [(A, 15, 1, 1, 1 / 22, 2 / 104)]),
    "trend_regimes": (
        "true",
        [
            (A, timestamp_at(0), timestamp_at(13), "level", 14, 0, False),
            (A, timestamp_at(14), timestamp_at(16), "above", 3, 2 / 102, False),
            (A, timestamp_at(17), timestamp_at(20), "below", 4, 0, False),
            (A, timestamp_at(21), timestamp_at(21), "above", 1, 0, True),
        ],
    ),
    "macro_correlation": (
        "true",
        [(A, "DX-Y.NYB", 0, 0, None), (A, "SPY", 4, 4 / 22, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(input_dir, name, rows)

    def run_job(name):
        df = all_jobs()[name](spark, str(input_dir)).where(EXPECTED[name][0])
        return name, collect_rows(df, *df.columns)

    return dict(run_concurrently(spark, *(partial(run_job, name) for name in EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(results, name):
    for row, expected in zip(results[name], EXPECTED[name][1], strict=True):
        leading_values = row[: len(expected)]
        approx_values = tuple(
            pytest.approx(x, abs=1e-9) if isinstance(x, float) else x
            for x in leading_values
        )
        assert approx_values == expected


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set with feature values 1, 3, 1, 3 (train) and 3, 5 (test), negated for ``macd``."""
    samples = [("train", 1, 0), ("train", 3, 1), ("train", 1, 1), ("train", 3, 1)]
    samples += [("test", 3, 0), ("test", 5, 0)]
    rows = [
        (
            A,
            timestamp_at(i),
            split,
            target,
            *(-x if name == "macd" else x for name in FEATURES),
        )
        for i, (split, x, target) in enumerate(samples)
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    schema = f"symbol string, ts timestamp, split string, target int, {feature_schema}"
    bars_df = create_local_dataframe(spark, rows, schema)
    return TrainingSet(
        KeyedFrame.bounded(bars_df), fit_scaler(bars_df.where(is_train()))
    )


def test_feature_drift_matches_hand_calculated_values(training):
    drift_df = profiles.compute_feature_drift(training).where(
        "feature_name IN ('macd', 'obv')"
    )
    assert collect_rows(drift_df, *drift_df.columns) == [
        (A, "macd", 2, -2, 1, 1),
        (A, "obv", 2, 2, 1, 1),
    ]


def test_feature_correlations_match_hand_calculated_values(training):
    rows = profiles.compute_feature_correlations(
        training.scaled().where(is_train())
    ).collect()
    correlations = {(row.name_a, row.name_b): row.correlation for row in rows}
    actual = [
        correlations["macd", "obv"],
        correlations["obv", "rsi_14"],
        correlations["obv", "target"],
    ]
    assert actual == pytest.approx([-1, 1, 1 / math.sqrt(3)])
