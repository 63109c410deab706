"""Jobs that turn input forecasts into signals, orders, log entries, charts and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from candlemill import publishing
from candlemill.durable_log import DurableLog
from candlemill.functions.decisions import is_trade
from candlemill.operators import alerts, signal_log
from candlemill.operators.bars import get_latest_bars
from candlemill.operators.indicators import atr
from candlemill.operators.orders import order_legs, size_orders
from candlemill.operators.signals import rank_top_signals, build_trades
from candlemill.plans.common import load_signals, load_trades
from candlemill.rules import TradingRules
from candlemill.schemas import BAR_KEY, DECISION_COLUMNS, LOG_FIELDS, SIGNAL_KEY
from candlemill.settings import resolve_run_time
from candlemill.sources.inputs import read_input
from candlemill.sources.log_csv import read_log_folder
from candlemill.sources.tables import OutputFolder


def signal_decisions(
    spark: SparkSession, input_dir: str, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Classify forecasts as long, short or no trade by threshold (default 56%) and trend filter."""
    signals = load_signals(spark, input_dir, rules)
    return signals.select(
        *BAR_KEY, "run_ts", "close_price", "ema_200", *DECISION_COLUMNS
    )


def setup_zones(
    spark: SparkSession, input_dir: str, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Return each trade signal's pullback entry, take-profit, stop-loss and win probability."""
    trades, _ = load_trades(spark, input_dir, rules)
    setup_columns = ["entry_price", "take_profit", "stop_loss", "win_prob"]
    return trades.rows().select(
        *BAR_KEY, "prediction", "close_price", "atr_14", *setup_columns
    )


def strongest_signals(
    spark: SparkSession, input_dir: str, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Return the top three longs and shorts by confidence for each hour, across all markets."""
    return rank_top_signals(load_signals(spark, input_dir, rules))


def order_intents(
    spark: SparkSession, input_dir: str, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Build each trade signal's order legs (default 100 quote units) at the market's precision."""
    return order_legs(_load_sized_trades(spark, input_dir, rules), rules=rules)


def log_records(
    spark: SparkSession, input_dir: str, rules: TradingRules = TradingRules()
) -> DataFrame:
    """Format each decision as a signal log entry."""
    return signal_log.log_records(load_signals(spark, input_dir, rules))


def chart_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each market's chart data: its last 100 logged prices, with trade markers."""
    entries = signal_log.last_entries(read_input(spark, input_dir, "signal_log"))
    return signal_log.chart_points(entries).select(
        "symbol", "point_index", "entry_id", "price", "marker", "marker_price"
    )


def no_trade_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Write an alert for each no-trade decision to an outbox, with the reason for not trading."""
    signals = load_signals(spark, input_dir, rules)
    outbox = signals.where(~is_trade()).select(
        *BAR_KEY,
        alerts.no_trade_status().alias("status"),
        alerts.no_trade_message().alias("message"),
    )
    return OutputFolder(spark, output_dir).table("no_trade_outbox").replace(outbox)


def trade_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Write an alert for each trade signal to an outbox, with its price levels and order status."""
    outbox = _load_sized_trades(spark, input_dir, rules).select(
        *BAR_KEY, "order_status", alerts.trade_message(rules).alias("message")
    )
    return OutputFolder(spark, output_dir).table("trade_outbox").replace(outbox)


def signal_log_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Log each market's latest signal and return the CSV export of its last 100 entries."""
    output = OutputFolder(spark, output_dir)
    signals = _materialize_signals(output, input_dir, run_time, rules)
    log = DurableLog(output)
    lines = log.update(read_input(spark, input_dir, "signal_log"), signals)
    run_entries = log.exported().join(signals, list(SIGNAL_KEY), "left_semi")
    joined = lines.join(
        run_entries.select("symbol", "line_no", "run_ts"), ["symbol", "line_no"], "left"
    )
    return joined.select(
        "symbol", "line_no", *LOG_FIELDS, isnotnull("run_ts").alias("is_new")
    )


def rolling_log_takeover(
    spark: SparkSession, log_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge overlapping snapshots of each market's rolling CSV log into one durable log.

    Snapshots are read from ``symbol=<percent-encoded symbol>/<number>.csv`` in ``log_dir`` and are
    not modified. Legitimately repeated entries are preserved, and ``possible_gap`` flags where a
    snapshot has no overlap. Later runs with the same ``output_dir`` import only new data. Each run
    exports the last 100 entries.
    """
    log = DurableLog(OutputFolder(spark, output_dir))
    log.update(read_log_folder(spark, log_dir))
    id_cols = col("entry_id").alias("entry_no"), col("copy_no").try_cast("int").alias(
        "copy_no"
    )
    imported_entries = log.entries().dropna(subset="copy_no")
    return imported_entries.select("symbol", *id_cols, *LOG_FIELDS, "possible_gap")


def signal_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Write the orders, log entry, chart and alert for each market's latest forecast."""
    output = OutputFolder(spark, output_dir)
    signals = _materialize_signals(output, input_dir, run_time, rules)
    markets, input_log = (
        read_input(spark, input_dir, name) for name in ("markets", "signal_log")
    )
    return publishing.publish(output, signals, markets, input_log, rules)


def _materialize_signals(
    output: OutputFolder, input_dir: str, run_time: datetime | None, rules: TradingRules
) -> DataFrame:
    """Materialize this run's signals from each market's latest forecast."""
    return publishing.signals_of_run(
        output,
        publishing.run_number(resolve_run_time(output.spark, run_time)),
        lambda: get_latest_bars(load_signals(output.spark, input_dir, rules, atr()), 1),
    )


def _load_sized_trades(
    spark: SparkSession, input_dir: str, rules: TradingRules
) -> DataFrame:
    trades, _ = load_trades(spark, input_dir, rules)
    return size_orders(
        trades, read_input(spark, input_dir, "markets"), rules.trade_size
    )
