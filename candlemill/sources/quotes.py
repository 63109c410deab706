"""Clean hourly macro quotes, which arrive with nested columns and local timestamp strings."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from candlemill.execution import with_columns_evaluated_once
from candlemill.functions.numbers import is_positive, nan_to_null
from candlemill.functions.times import as_utc, parse_instant
from candlemill.functions.validity import (
    ValidationRules,
    filter_valid_rows,
    filter_invalid_rows,
)
from candlemill.operators.keyed import get_latest_per_key
from candlemill.schemas import OHLCV

# The macro tickers (an S&P 500 fund and the US dollar index) mapped to their column prefixes,
# and the lookback window for their quotes.
MACRO_SERIES = {"SPY": "spy", "DX-Y.NYB": "dxy"}
LOOKBACK_DAYS = 729


def macro_quotes(
    raw_quotes: DataFrame,
    end: datetime,
    tickers: Iterable[str] = tuple(MACRO_SERIES),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return valid, flattened quotes in the lookback window before ``end``.

    Deduplicates by ticker and UTC timestamp, keeping the most recently loaded quote.
    """
    end = as_utc(end)
    start = end - timedelta(days=lookback_days)
    quotes = (
        filter_valid_rows(_flatten_quotes(raw_quotes, tickers), _quote_rules())
        .where((col("ts") >= lit(start)) & (col("ts") < lit(end)))
        .select("ticker", "ts", *OHLCV, "quote_id")
    )
    return get_latest_per_key(quotes, ["ticker", "ts"], "quote_id").drop("quote_id")


def get_rejected_quotes(
    raw_quotes: DataFrame, tickers: Iterable[str] = tuple(MACRO_SERIES)
) -> DataFrame:
    """Return quotes for ``tickers`` with an unparseable timestamp or an invalid close price."""
    return filter_invalid_rows(
        _flatten_quotes(raw_quotes, tickers), _quote_rules()
    ).select("quote_id", "ticker", "quote_time", "ohlcv", "reason")


def _quote_rules() -> ValidationRules:
    return {
        "bad_time": col("ts").isNotNull(),
        "bad_close_price": is_positive("close_price"),
    }


def _flatten_quotes(raw_quotes: DataFrame, tickers: Iterable[str]) -> DataFrame:
    filtered = raw_quotes.where(col("ticker").isin(*tickers))
    parsed = with_columns_evaluated_once(filtered, {"ts": parse_instant("quote_time")})
    return parsed.withColumns({name: nan_to_null(col("ohlcv")[name]) for name in OHLCV})
