"""Convert forecast probabilities into trading signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc

from candlemill.execution import checkpoint
from candlemill.functions.decisions import (
    build_decision_columns,
    is_trade,
    trend_side,
    build_trade_zone_columns,
)
from candlemill.functions.times import floor_hours
from candlemill.functions.validity import filter_valid_rows, forecast_rules
from candlemill.operators.indicators import (
    Indicator,
    add_indicators,
    ema,
    forward_label,
)
from candlemill.operators.keyed import KeyedFrame, get_latest_per_key, get_top_n_per_key
from candlemill.operators.series import Series
from candlemill.rules import TradingRules
from candlemill.schemas import BAR_KEY


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each bar."""
    return get_latest_per_key(
        filter_valid_rows(forecasts, forecast_rules()), BAR_KEY, "forecast_id"
    )


def join_forecasts_to_bars(
    forecasts: DataFrame, bars: Series, indicators: Sequence[Indicator]
) -> KeyedFrame:
    """Compute indicators over the full series, then inner join each bar to its latest forecast."""
    latest_forecasts = get_latest_forecasts(forecasts)
    enriched_bars = add_indicators(bars, *indicators).keyed()
    return enriched_bars.transform(lambda df: df.join(latest_forecasts, list(BAR_KEY)))


def judged_forecasts(
    forecasts: DataFrame, bars: Series, *indicators: Indicator
) -> DataFrame:
    """Return the forecasts with a known outcome, labelled with ``target``."""
    matched = join_forecasts_to_bars(
        forecasts, bars, [forward_label(), *indicators]
    ).rows()
    return matched.where(col("future_close").isNotNull())


def decide(scored: DataFrame, threshold: float = TradingRules.gate) -> DataFrame:
    """Add decision columns based on ``p_up``, ``p_down``, ``close_price`` and ``ema_200``."""
    return scored.withColumns(build_decision_columns(trend_side(), threshold))


def decide_forecasts(
    forecasts: DataFrame,
    bars: Series,
    rules: TradingRules,
    *extra_indicators: Indicator
) -> KeyedFrame:
    """Generate a signal for each forecast that matches a bar, with any ``extra_indicators``."""
    scored = join_forecasts_to_bars(forecasts, bars, [ema(200), *extra_indicators])
    return scored.transform(lambda df: decide(df, rules.gate))


def build_trades(signals: DataFrame, rules: TradingRules = TradingRules()) -> DataFrame:
    """Return long and short signals with price levels and win probability; requires ``atr_14``."""
    return signals.where(is_trade()).withColumns(build_trade_zone_columns(rules))


def rank_top_signals(signals: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` signals by confidence per hour and direction, across all symbols."""
    group_cols = ["hour_start", "prediction"]
    output_cols = [*BAR_KEY, "close_price", "confidence"]
    candidates = checkpoint(
        signals.where(is_trade())
        .withColumn("hour_start", floor_hours("ts"))
        .select(*group_cols, *output_cols)
    )
    order_cols = [desc("confidence"), asc("symbol"), asc("ts")]
    counts = candidates.groupBy(*group_cols).agg(count("*").alias("candidate_count"))
    top_signals = get_top_n_per_key(candidates, group_cols, order_cols, top_n, "place")
    return top_signals.join(counts, group_cols).select(
        *group_cols, "place", *output_cols, "candidate_count"
    )
