"""Input table schemas and column groups shared across jobs."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("symbol", "ts")
BAR_COLUMNS = (*BAR_KEY, *OHLCV)
SIGNAL_KEY = (*BAR_KEY, "run_ts")

# A row's zero-based index within its series, and the block it belongs to in a long series.
POSITION = "_position"
BLOCK = "_block"

# Feature columns, in the order the model expects.
FEATURES = (
    "return_1h",
    "dist_ema9",
    "dist_ema21",
    "roc_4h",
    "roc_24h",
    "atr_pct",
    "hour_sin",
    "hour_cos",
    "spy_return",
    "dxy_return",
    "dist_to_golden_pocket",
    "rsi_14",
    "obv",
    "macd",
    "macd_histogram",
)

# The features plus two indicators used only for trading decisions.
INDICATORS = (*FEATURES, "atr_14", "ema_200")

# Price columns required by signal outputs, and columns added by the decision step.
SIGNAL_PRICE_COLUMNS = ("close_price", "high_price", "low_price")
DECISION_COLUMNS = ("prediction", "confidence", "direction")

LOG_FIELDS = (
    "time_label",
    "price",
    "prediction",
    "confidence",
    "high_price",
    "low_price",
)

_OHLCV_FIELDS = ", ".join(f"{name} double" for name in OHLCV)
BAR_SCHEMA = f"symbol string, ts timestamp, {_OHLCV_FIELDS}"

SIGNAL_SCHEMA = (
    "symbol string, ts timestamp, run_ts timestamp, close_price double, high_price double, "
    "low_price double, atr_14 double, ema_200 double, p_down double, p_up double, "
    "prediction int, confidence double, direction string"
)

INPUT_SCHEMAS = {
    "ticks": (
        "tick_id bigint, symbol string, ts timestamp, price double, quantity double, "
        "received_at timestamp"
    ),
    "bar_history": f"load_id bigint, {BAR_SCHEMA}",
    "history_files": "file_id bigint, symbol string, csv_text string",
    "candle_payloads": "fetch_id bigint, symbol string, fetched_at timestamp, payload string",
    "macro_quotes": (
        f"quote_id bigint, ticker string, quote_time string, ohlcv struct<{_OHLCV_FIELDS}>"
    ),
    "forecasts": (
        "forecast_id bigint, symbol string, ts timestamp, run_ts timestamp, p_down double, "
        "p_up double"
    ),
    "signal_log": (
        "entry_id bigint, symbol string, time_label string, price double, prediction string, "
        "confidence double, high_price double, low_price double"
    ),
    "markets": "symbol string, lot_step decimal(28,12), price_tick decimal(28,12)",
}
