"""Jobs that ingest raw inputs into validated tables and quarantine bad records with a reason."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.execution import checkpoint, run_concurrently
from candlemill.functions.validity import bar_rules, filter_invalid_rows
from candlemill.operators.bars import build_bar_series, classify_incoming, clean_bars
from candlemill.operators.indicators import add_indicators
from candlemill.operators.macro import forward_filled_returns, join_exact
from candlemill.operators.signal_log import typed_entries
from candlemill.operators.stitch import build_stitched_series
from candlemill.plans.common import (
    ingest_history_files,
    load_macro,
    load_stitched,
    quarantine_live_inputs,
)
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, POSITION
from candlemill.settings import resolve_run_time
from candlemill.sources.candles import (
    decode_candles,
    get_failed_fetches,
    get_latest_fetches,
    get_rejected_candles,
)
from candlemill.sources.inputs import read_input
from candlemill.sources.quotes import (
    LOOKBACK_DAYS,
    MACRO_SERIES,
    macro_quotes,
    get_rejected_quotes,
)
from candlemill.sources.tables import OutputFolder


def clean_bar_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the history into one indexed bar per market and timestamp."""
    history = read_input(spark, input_dir, "bar_history")
    bars = (
        build_bar_series(history)
        .rows()
        .select(*BAR_COLUMNS, col(POSITION).alias("bar_index"))
    )
    return OutputFolder(spark, output_dir).replace_tables(
        clean_bars=bars, quarantined_loads=filter_invalid_rows(history, bar_rules())
    )["clean_bars"]


def history_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse history CSV files into one table of UTC bars, using each file's own header."""
    files = read_input(spark, input_dir, "history_files")
    return ingest_history_files(files, OutputFolder(spark, output_dir))


def live_candle_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode all exchange responses into candles, quarantining failed fetches and bad candles."""
    payloads = read_input(spark, input_dir, "candle_payloads")
    return OutputFolder(spark, output_dir).replace_tables(
        live_candles=decode_candles(payloads),
        quarantined_fetches=get_failed_fetches(payloads),
        quarantined_candles=get_rejected_candles(payloads),
    )["live_candles"]


def macro_quote_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    tickers: Sequence[str] = tuple(MACRO_SERIES),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write flattened UTC quotes for ``tickers`` in the lookback window before ``run_time``."""
    raw_quotes = read_input(spark, input_dir, "macro_quotes")
    return OutputFolder(spark, output_dir).replace_tables(
        macro_quotes=macro_quotes(
            raw_quotes, resolve_run_time(spark, run_time), tickers, lookback_days
        ),
        quarantined_quotes=get_rejected_quotes(raw_quotes, tickers),
    )["macro_quotes"]


def signal_log_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse legacy signal logs into a typed table with UTC timestamps, keeping invalid entries."""
    entries = typed_entries(read_input(spark, input_dir, "signal_log"))
    return OutputFolder(spark, output_dir).table("typed_log").replace(entries)


def stitch_live_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history stitched with each market's latest candles, and record failed fetches."""
    stitched = load_stitched(spark, input_dir).rows()
    latest_fetches = get_latest_fetches(read_input(spark, input_dir, "candle_payloads"))
    return OutputFolder(spark, output_dir).replace_tables(
        stitched_bars=stitched.select(
            *BAR_COLUMNS, "origin", col(POSITION).alias("bar_index")
        ),
        failed_newest_fetches=get_failed_fetches(latest_fetches),
    )["stitched_bars"]


def market_data_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Combine history files, the latest fetch and macro returns into one series per market."""
    output = OutputFolder(spark, output_dir)
    payloads = read_input(spark, input_dir, "candle_payloads")
    history, macro, _ = run_concurrently(
        spark,
        lambda: history_csv_ingest(spark, input_dir, output.root),
        lambda: load_macro(spark, input_dir, run_time),
        lambda: quarantine_live_inputs(input_dir, output),
    )
    stitched = build_stitched_series(
        history.withColumnRenamed("file_id", "load_id"), payloads
    )
    joined = add_indicators(
        join_exact(stitched, macro), *forward_filled_returns()
    ).rows()
    series = joined.select(*BAR_COLUMNS, "origin", "spy_return", "dxy_return")
    return output.table("market_series").replace(series)


def history_backfill_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert history files into the bar table and return it with each row's change type.

    The table is initialized from the cleaned bar history. Only new or changed bars are written.
    """
    output = OutputFolder(spark, output_dir)
    table = output.table("bars", BAR_KEY)
    incoming, _ = run_concurrently(
        spark,
        lambda: history_csv_ingest(spark, input_dir, output.root),
        lambda: table.start_as(
            lambda: clean_bars(read_input(spark, input_dir, "bar_history"))
        ),
    )
    classified = checkpoint(classify_incoming(table.read(), incoming))
    table.upsert(classified.where(col("change_kind") != "same").select(*BAR_COLUMNS))
    change_kinds = classified.select(*BAR_KEY, "change_kind")
    return (
        table.read()
        .join(change_kinds, list(BAR_KEY), "left")
        .fillna("kept", "change_kind")
    )
