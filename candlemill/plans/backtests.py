"""Jobs that evaluate forecasts and signals against subsequent prices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.models.recalibration import recalibrate
from candlemill.operators import evaluation, outcomes, paper_trading
from candlemill.operators.bars import clean_bars
from candlemill.operators.chains import select_non_overlapping_trades
from candlemill.operators.indicators import Indicator, ema
from candlemill.operators.orders import size_orders
from candlemill.operators.series import Series
from candlemill.operators.signal_log import forward_test
from candlemill.operators.signals import judged_forecasts
from candlemill.plans.common import load_bars, load_closes, load_trades
from candlemill.rules import TradingRules
from candlemill.schemas import BAR_KEY, SIGNAL_PRICE_COLUMNS
from candlemill.sources.inputs import read_input

# Default strategy configurations to compare in a backtest.
STRATEGIES = {
    "default": TradingRules(),
    "quick": TradingRules(
        0.52, 50, horizon=3, rise=1.0005, take_profit=1.005, stop=0.9975
    ),
    "patient": TradingRules(
        0.6, 1000, horizon=24, rise=1.005, take_profit=1.04, stop=0.98
    ),
}


def strategy_backtest(
    spark: SparkSession,
    input_dir: str,
    settings: Mapping[str, TradingRules] = STRATEGIES,
) -> DataFrame:
    """Summarize trades and profit, excluding fees, per market and strategy configuration."""
    return paper_trading.profit_by_market(
        *_load_orders_and_bars(spark, input_dir, settings)
    )


def paper_equity_curve(
    spark: SparkSession, input_dir: str, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Compute daily committed capital, unrealized and realized PnL and drawdown per quote asset."""
    trades = paper_trading.settled_trades(
        *_load_orders_and_bars(spark, input_dir, {"": rules})
    )
    closes = clean_bars(read_input(spark, input_dir, "bar_history"), ["close_price"])
    return paper_trading.equity_curve(trades, closes)


def bracket_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Determine whether later bars hit each trade signal's take-profit or stop-loss first."""
    trades, bars = load_trades(spark, input_dir)
    return outcomes.settle_on_bars(trades.rows(), bars).select(
        *BAR_KEY, "prediction", "outcome", "exit_ts", "exit_price", "bars_held"
    )


def tick_bracket_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Settle trade signals against ticks, which resolve the order of events within an hour."""
    trades, _ = load_trades(spark, input_dir)
    return outcomes.settle_on_ticks(trades, read_input(spark, input_dir, "ticks"))


def pullback_fills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each alert's pullback entry price was reached within six bars."""
    trades, bars = load_trades(spark, input_dir)
    return outcomes.pullback_fills(trades.rows(), bars)


def non_overlapping_signals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select non-overlapping trades per market to avoid double-counting price moves."""
    trades, bars = load_trades(spark, input_dir)
    return select_non_overlapping_trades(outcomes.settle_on_bars(trades.rows(), bars))


def open_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count open long positions over time, assuming every long signal opens a new position."""
    trades, bars = load_trades(spark, input_dir)
    sized_orders = size_orders(trades, read_input(spark, input_dir, "markets"))
    planned_orders = sized_orders.where(col("order_status") == "planned")
    return outcomes.open_exposure(outcomes.settle_on_bars(planned_orders, bars))


def win_prob_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the win probability in alerts with how often the take-profit was hit first."""
    trades, bars = load_trades(spark, input_dir)
    return outcomes.compute_win_rates(outcomes.settle_on_bars(trades.rows(), bars))


def log_forward_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate logged long and short signals against the price six bars later."""
    return forward_test(
        read_input(spark, input_dir, "signal_log"), load_closes(spark, input_dir)
    )


def forecast_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the accuracy and exact ROC AUC of the input forecasts, per market and overall."""
    scores = evaluation.scores_by_symbol(_judged(spark, input_dir))
    forecast_count = col("row_count").alias("forecast_count")
    return scores.select(
        "is_total", "symbol", forecast_count, "up_count", "accuracy", "auc"
    )


def forecast_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare forecast probabilities with the observed rate of price rises, in 5% bins."""
    return evaluation.calibration(_judged(spark, input_dir))


def forecast_recalibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recalibrate each market's probabilities so a threshold is comparable across markets."""
    return recalibrate(_judged(spark, input_dir))


def threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute trade count and hit rate at 50-70% thresholds, with and without the trend filter."""
    return evaluation.threshold_sweep(_judged(spark, input_dir, ema(200)))


def _judged(spark: SparkSession, input_dir: str, *indicators: Indicator) -> DataFrame:
    forecasts = read_input(spark, input_dir, "forecasts")
    return judged_forecasts(forecasts, load_closes(spark, input_dir), *indicators)


def _load_orders_and_bars(
    spark: SparkSession, input_dir: str, settings: Mapping[str, TradingRules]
) -> tuple[DataFrame, Series]:
    forecasts, markets = (
        read_input(spark, input_dir, name) for name in ("forecasts", "markets")
    )
    bars = load_bars(spark, input_dir, SIGNAL_PRICE_COLUMNS)
    return paper_trading.orders_by_setting(forecasts, bars, markets, settings), bars
