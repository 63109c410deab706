"""Column expressions for trading decisions and trade price levels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit, when

from candlemill.functions.numbers import nearly_equal
from candlemill.rules import TradingRules, to_decimal

# Values of ``prediction``, and their labels in the signal log.
LONG, SHORT, NO_TRADE = 1, 0, -1
PREDICTION_LOG_LABELS = {LONG: "LONG", SHORT: "SHORT", NO_TRADE: "NONE"}

# Values of ``direction``.
BUY = "LONG (BUY)"
SELL = "SHORT (SELL)"
NO_TRADE_TREND_FILTER = "NO TRADE (TREND FILTER)"
NO_TRADE_LOW_CONFIDENCE = "NO TRADE (CONFIDENCE TOO LOW)"

# Pullback entry offset in multiples of the average true range (ATR), and the fixed factor applied
# to the confidence to get the win probability that alerts claim.
PULLBACK = {LONG: -0.5, SHORT: 0.5}
WIN_PROBABILITY_FACTOR = 0.85


def is_long() -> Column:
    """Return whether ``prediction`` is a long."""
    return col("prediction") == LONG


def is_trade() -> Column:
    """Return whether ``prediction`` is a long or a short."""
    return col("prediction") != NO_TRADE


def trend_side(price_col: str = "close_price") -> Column:
    """Classify the close as ``above``, ``below`` or ``level`` with the 200-bar EMA."""
    close, ema = col(price_col), col("ema_200")
    is_level = nearly_equal(close, ema, 1e-12)
    return when(is_level, "level").when(close > ema, "above").otherwise("below")


def build_decision_columns(
    trend: Column, threshold: Column | float
) -> dict[str, Column]:
    """Build ``prediction``, ``confidence`` and ``direction`` from the forecast and the trend.

    A trade is signalled when ``p_up`` or ``p_down`` reaches ``threshold``, with ``p_up`` taking
    precedence. The trend filter rejects counter-trend signals.
    """
    p_up, p_down = col("p_up"), col("p_down")
    long_signal = p_up >= threshold
    short_signal = ~long_signal & (p_down >= threshold)
    enter_long = long_signal & (trend != "below")
    enter_short = short_signal & (trend != "above")
    signal_prob = when(long_signal, p_up).when(short_signal, p_down)
    no_trade_label = when(signal_prob.isNull(), NO_TRADE_LOW_CONFIDENCE).otherwise(
        NO_TRADE_TREND_FILTER
    )
    return {
        "prediction": when(enter_long, LONG)
        .when(enter_short, SHORT)
        .otherwise(NO_TRADE),
        "confidence": coalesce(signal_prob, greatest(p_up, p_down)),
        "direction": when(enter_long, BUY)
        .when(enter_short, SELL)
        .otherwise(no_trade_label),
    }


def build_trade_zone_columns(rules: TradingRules) -> dict[str, Column]:
    """Build the pullback entry, exits and claimed win probability; all null without a trade."""

    def select_by_side(values: dict[int, float]) -> Column:
        return when(is_long(), values[LONG]).when(is_trade(), values[SHORT])

    def mirror_for_short(factor: float) -> Column:
        return select_by_side({LONG: factor, SHORT: float(2 - to_decimal(factor))})

    close = col("close_price")
    return {
        "entry_price": close + col("atr_14") * select_by_side(PULLBACK),
        "take_profit": close * mirror_for_short(rules.take_profit),
        "stop_loss": close * mirror_for_short(rules.stop),
        "win_prob": when(is_trade(), col("confidence") * WIN_PROBABILITY_FACTOR),
    }


def probability_bin(probability_col: str, num_bins: int = 20) -> Column:
    """Return the index of a probability's equal-width bin; 1.0 falls in the last bin."""
    return least(floor(col(probability_col) * num_bins), lit(num_bins - 1)).cast("int")
