"""Parse raw exchange responses: JSON arrays of ``[epoch ms, open, high, low, close, volume]``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    get,
    lit,
    octet_length,
    posexplode,
    replace,
    rint,
    size,
    timestamp_millis,
    when,
)

from candlemill.functions.times import HOUR, micros_between
from candlemill.functions.validity import (
    ValidationRules,
    filter_valid_rows,
    bar_rules,
    filter_invalid_rows,
)
from candlemill.operators.keyed import KeyedFrame, get_latest_per_key, get_top_n_per_key
from candlemill.schemas import OHLCV

FETCH_COLUMNS = ("fetch_id", "symbol", "fetched_at")

_YEAR_10000_MILLIS = 253_402_300_800_000


def _json_array_pattern(item: str) -> str:
    # Possessive quantifiers keep matching linear and avoid stack overflows on long payloads.
    return rf"\[{_WHITESPACE_PATTERN}(?:{item}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{item}{_WHITESPACE_PATTERN})*+)?+\]"


# from_json alone is too permissive: it accepts quoted numbers, null candles and trailing text.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_VALUE_PATTERN = r"(?>-?+(?>0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|null)"
_PAYLOAD_PATTERN = rf"\A{_WHITESPACE_PATTERN}{_json_array_pattern(_json_array_pattern(_VALUE_PATTERN))}{_WHITESPACE_PATTERN}\z"


def is_well_formed() -> Column:
    """Check that ``payload`` is an array of arrays of numbers or nulls (a successful fetch)."""
    return coalesce(col("payload").rlike(_PAYLOAD_PATTERN), lit(False))


def is_closed() -> Column:
    """Check whether a candle's hour had ended when it was fetched."""
    return micros_between("ts", "fetched_at") >= HOUR


def get_latest_fetches(payloads: DataFrame) -> DataFrame:
    """Return the latest fetch for each symbol, whether or not it succeeded."""
    order_by = [desc("fetched_at"), desc("fetch_id")]
    return get_top_n_per_key(payloads, ["symbol"], order_by, 1, "_place").drop("_place")


def listed_candles(payloads: DataFrame) -> DataFrame:
    """Return valid candles, including duplicates, with their payload index as ``candle_no``."""
    return filter_valid_rows(_explode_candles(payloads), _candle_rules()).select(
        *FETCH_COLUMNS, "ts", *OHLCV, "candle_no"
    )


def candles_by_symbol(payloads: DataFrame) -> KeyedFrame:
    """Return :func:`listed_candles` keyed by symbol, with large symbols split.

    Row counts are estimated from opening brackets to avoid parsing the JSON twice.
    """
    bracket_count = octet_length("payload") - octet_length(replace("payload", lit("[")))
    return KeyedFrame.of(payloads, weight=bracket_count).transform(listed_candles)


def decode_candles(payloads: DataFrame) -> DataFrame:
    """Deduplicate redelivered fetches and return the last valid candle per fetch and timestamp."""
    fetches = payloads.dropDuplicates(["fetch_id"])
    candles = get_latest_per_key(
        listed_candles(fetches), [*FETCH_COLUMNS, "ts"], "candle_no"
    )
    return candles.drop("candle_no").withColumn("is_closed", is_closed())


def get_failed_fetches(payloads: DataFrame) -> DataFrame:
    """Return fetches with a missing or malformed response, with the payload and failure reason."""
    rules = {
        "no_response": col("payload").isNotNull(),
        "malformed_response": is_well_formed(),
    }
    return filter_invalid_rows(payloads, rules).dropDuplicates(["fetch_id"])


def get_rejected_candles(payloads: DataFrame) -> DataFrame:
    """Return invalid candles from successful fetches, with their index and rejection reason."""
    invalid = filter_invalid_rows(_explode_candles(payloads), _candle_rules())
    return invalid.select(*FETCH_COLUMNS, "candle_no", "candle", "reason").distinct()


def _candle_rules() -> ValidationRules:
    return {"wrong_length": size("candle") == 1 + len(OHLCV), **bar_rules()}


def _explode_candles(payloads: DataFrame) -> DataFrame:
    candles = when(is_well_formed(), from_json("payload", "array<array<double>>"))
    millis = get("candle", 0)
    is_valid_timestamp = (
        (millis >= 0) & (millis < _YEAR_10000_MILLIS) & (millis == rint(millis))
    )
    return payloads.select(
        *FETCH_COLUMNS, posexplode(candles).alias("candle_no", "candle")
    ).withColumns(
        {
            "ts": timestamp_millis(when(is_valid_timestamp, millis).cast("long")),
            **{name: get("candle", index) for index, name in enumerate(OHLCV, start=1)},
        }
    )
