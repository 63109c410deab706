"""Per-symbol calibration of forecast probabilities using Platt scaling (Platt, 1999).

The loss depends on the forecasts only through the distribution of their log-odds. Spark aggregates
that to the count, mean and standard deviation of narrow bins, in one pass and mostly map-side. Each
symbol has under 60,000 bins regardless of its forecast count, and fitting needs no further pass.
Two points per bin reproduce those moments, leaving an error that is cubic in the bin width:
about 1e-11 for a slope near 1.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log, stddev_pop

from candlemill.execution import register_module_by_value
from candlemill.functions.numbers import clamp

register_module_by_value(__name__)

_BINS_PER_UNIT = 4096
_IDENTITY_COEFFICIENTS = np.array([0.0, 1.0])
_MAX_STEPS = 100


def recalibrate(predictions: DataFrame) -> DataFrame:
    """Fit a per-symbol ``intercept`` and ``slope`` of ``target`` on the log-odds of ``p_up``.

    Minimizes the summed log loss plus half the squared distance from the identity calibration. The
    penalty keeps the optimum unique even if a symbol has only one class.
    """
    p_up = clamp(col("p_up"), 0.001, 0.999)
    log_odds = col("log_odds")
    bins = (
        predictions.withColumn("log_odds", log(p_up / (1 - p_up)))
        .groupBy("symbol", floor(log_odds * _BINS_PER_UNIT).alias("bin"))
        .agg(
            count("*").alias("rows"),
            avg(log_odds).alias("mean"),
            stddev_pop(log_odds).alias("deviation"),
            F.sum("target").alias("ups"),
            F.sum(log_odds * col("target")).alias("up_log_odds"),
        )
    )
    schema = "symbol string, forecast_count bigint, intercept double, slope double"
    return bins.groupBy("symbol").applyInArrow(_fit_symbol, schema)


def _fit_symbol(bins: pa.Table) -> pa.Table:
    counts, mean, stddev = (
        bins[name].to_numpy() for name in ("rows", "mean", "deviation")
    )
    points = np.concatenate([mean - stddev, mean + stddev])
    observed = np.array(
        [bins[name].to_numpy().sum() for name in ("ups", "up_log_odds")]
    )
    intercept, slope = _solve_newton(points, np.tile(counts / 2, 2), observed)
    fit = {
        "forecast_count": [int(counts.sum())],
        "intercept": [intercept],
        "slope": [slope],
    }
    return pa.table({"symbol": bins["symbol"][:1], **fit})


def _solve_newton(
    points: np.ndarray, weights: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Solve for the coefficients by Newton's method, with step halving to avoid overshooting."""
    design = np.column_stack([np.ones_like(points), points])

    def predict_proba(coef: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(design @ coef / 2)) / 2

    def gradient(coef: np.ndarray) -> np.ndarray:
        return (
            (weights * predict_proba(coef)) @ design
            - observed
            + coef
            - _IDENTITY_COEFFICIENTS
        )

    coef = np.zeros(2)
    for _ in range(_MAX_STEPS):
        p, grad = predict_proba(coef), gradient(coef)
        step = np.linalg.solve(
            (design.T * (weights * p * (1 - p))) @ design + np.eye(2), grad
        )
        while np.linalg.norm(gradient(coef - step)) > np.linalg.norm(grad):
            step /= 2
        coef = coef - step
        if np.abs(step).max() < 1e-11:
            return coef
    raise ArithmeticError(f"the recalibration didn't converge in {_MAX_STEPS} steps")
