"""Evaluate models on held-out rows and against slow, exact reference implementations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from candlemill.execution import create_local_dataframe
from candlemill.models.recalibration import recalibrate
from candlemill.plans import backtests
from candlemill.plans.common import load_training_set
from tests.builders import NOW, write_table
from tests.comparison import defined


def as_pandas(df):
    return df.toArrow().to_pandas()


def auc(predictions):
    positive_scores, negative_scores = (
        predictions.p_up[predictions.target == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def fit_reference_logistic(design_matrix, target, penalties, prior_mean):
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(300):
        p = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (p - target) + penalties * (weights - prior_mean)
        hessian = (design_matrix.T * (p * (1 - p))) @ design_matrix + np.diag(penalties)
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights


def assert_recalibrated(fitted_rows, forecasts):
    assert len(fitted_rows) == forecasts.symbol.nunique()
    for row in fitted_rows:
        symbol_forecasts = forecasts[forecasts.symbol == row.symbol]
        p = symbol_forecasts.p_up.clip(0.001, 0.999).to_numpy()
        design_matrix = np.column_stack([np.ones(len(p)), np.log(p / (1 - p))])
        expected = fit_reference_logistic(
            design_matrix,
            symbol_forecasts.target.to_numpy(),
            np.ones(2),
            np.array([0, 1]),
        )
        assert row.forecast_count == len(symbol_forecasts)
        assert [row.intercept, row.slope] == pytest.approx(expected, rel=1e-6, abs=1e-8)


@pytest.fixture(scope="module")
def odd_training(spark, odd_dir):
    return load_training_set(spark, odd_dir, NOW)


def test_recalibration_converges_to_exact_optimum(spark, odd_dir):
    fitted_rows = backtests.forecast_recalibration(spark, odd_dir).collect()
    assert_recalibrated(fitted_rows, defined("judged_forecasts", odd_dir).to_pandas())


def test_recalibration_handles_dense_bins_and_degenerate_labels(spark):
    rng = np.random.default_rng(2)
    narrow_probs = rng.uniform(0.49, 0.51, 40_000)
    wide_probs = rng.uniform(0, 1, 40_000)
    markets = {
        "crowded": (narrow_probs, rng.random(len(narrow_probs)) < narrow_probs),
        "separable": (narrow_probs, narrow_probs > 0.5),
        "backwards": (wide_probs, wide_probs < 0.3),
        "one class": (np.ones(500), np.zeros(500)),
    }
    forecasts = pd.concat(
        pd.DataFrame({"symbol": symbol, "p_up": p_up, "target": target.astype(int)})
        for symbol, (p_up, target) in markets.items()
    )
    forecasts_df = create_local_dataframe(
        spark, forecasts.values, "symbol string, p_up double, target int"
    )
    assert_recalibrated(recalibrate(forecasts_df).collect(), forecasts)
