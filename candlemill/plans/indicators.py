"""Jobs that compute a single indicator or view over the full bar history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import indicators
from candlemill.operators.bars import clean_bars, get_latest_bars, resample_bars
from candlemill.operators.features import EMA_SPANS, return_indicators
from candlemill.operators.indicators import Indicator, add_indicators
from candlemill.operators.keyed import alias_columns
from candlemill.operators.macro import forward_filled_returns, join_as_of, join_exact
from candlemill.operators.series import Series
from candlemill.plans.common import load_bars, load_closes, load_macro, load_quotes
from candlemill.schemas import BAR_KEY, OHLCV, SIGNAL_PRICE_COLUMNS
from candlemill.sources.inputs import read_input


def price_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the one-bar return and the 4-bar and 24-bar rate of change for each bar."""
    columns = ["close_price", "return_1h", "roc_4h", "roc_24h"]
    return _compute_bar_indicators(
        load_closes(spark, input_dir), return_indicators(), columns
    )


def average_true_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the true range, its 14-bar mean (ATR), and the ATR relative to the close."""
    bars = load_bars(spark, input_dir, SIGNAL_PRICE_COLUMNS)
    return _compute_bar_indicators(
        bars, [indicators.atr()], ["true_range", "atr_14", "atr_pct"]
    )


def ema_distances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 9, 21 and 200-bar EMAs and the close's distance from the 9 and 21-bar EMAs."""
    columns = ["ema_9", "ema_21", "ema_200", "dist_ema9", "dist_ema21"]
    emas = [indicators.ema(span) for span in EMA_SPANS]
    return _compute_bar_indicators(load_closes(spark, input_dir), emas, columns)


def relative_strength(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) for each bar."""
    return _compute_bar_indicators(
        load_closes(spark, input_dir), [indicators.rsi()], ["rsi_14"]
    )


def macd_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the MACD (12, 26, 9) line and histogram for each bar."""
    return _compute_bar_indicators(
        load_closes(spark, input_dir), [indicators.macd()], ["macd", "macd_histogram"]
    )


def on_balance_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each bar's OBV: cumulative volume, signed by the change in the close."""
    bars = load_bars(spark, input_dir, ["close_price", "volume"])
    return _compute_bar_indicators(bars, [indicators.obv()], ["obv"])


def fibonacci_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 72-bar high and low, their 61.8% retracements and distance to the nearer one."""
    levels = ["rolling_high", "rolling_low", "fib_support", "fib_resistance"]
    bars = load_bars(spark, input_dir, SIGNAL_PRICE_COLUMNS)
    return _compute_bar_indicators(
        bars, [indicators.fibonacci()], [*levels, "dist_to_golden_pocket"]
    )


def forward_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each bar by whether the close is more than 0.1% higher six bars later."""
    columns = ["close_price", "future_close", "target"]
    return _compute_bar_indicators(
        load_closes(spark, input_dir), [indicators.forward_label()], columns
    )


def hour_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each bar's UTC hour of day as cyclical sine and cosine features."""
    bar_keys = clean_bars(read_input(spark, input_dir, "bar_history"), values=())
    return bar_keys.select(
        *BAR_KEY, *alias_columns(indicators.cyclical_hour_encoding().outputs)
    )


def macro_join_fill(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Join macro returns to bars on exact timestamp and forward-fill across market closures."""
    bars = join_exact(
        load_bars(spark, input_dir, ()), load_macro(spark, input_dir, run_time)
    )
    return _compute_bar_indicators(
        bars, forward_filled_returns(), ["spy_return", "dxy_return"]
    )


def macro_asof_returns(
    spark: SparkSession, input_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """As-of join the latest macro returns at or before each bar, so half-past quotes match too."""
    bar_keys = clean_bars(read_input(spark, input_dir, "bar_history"), values=())
    return join_as_of(bar_keys, load_quotes(spark, input_dir, run_time))


def recent_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each market's latest 200 bars, the size of one live fetch."""
    bars = clean_bars(read_input(spark, input_dir, "bar_history"))
    return get_latest_bars(bars).select(*BAR_KEY, "recency", *OHLCV)


def multi_interval_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample hourly bars into 4-hour and daily candles."""
    return resample_bars(clean_bars(read_input(spark, input_dir, "bar_history")))


def _compute_bar_indicators(
    bars: Series, indicator_specs: Sequence[Indicator], columns: Sequence[str]
) -> DataFrame:
    return add_indicators(bars, *indicator_specs).rows().select(*BAR_KEY, *columns)
