"""Streaming signal generation from incoming forecasts, a saved model, or a per-batch refit."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import checkpoint, run_concurrently, materialize
from candlemill.functions.validity import (
    filter_valid_rows,
    forecast_rules,
    filter_invalid_rows,
)
from candlemill.hourly import refit_and_publish
from candlemill.models.direction import DirectionModel
from candlemill.models.settings import BoostingSettings
from candlemill.operators.bars import clean_bars
from candlemill.operators.indicators import add_indicators, ema
from candlemill.operators.keyed import KeyedFrame, get_latest_per_key
from candlemill.operators.macro import pivot_returns_by_time
from candlemill.operators.series import Series
from candlemill.operators.signal_log import log_records
from candlemill.operators.signals import decide
from candlemill.operators.training import TrainingSet
from candlemill.publishing import newest_signals
from candlemill.rules import TradingRules
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, SIGNAL_KEY, SIGNAL_PRICE_COLUMNS
from candlemill.sources.partitions import DailyPartitioning
from candlemill.sources.quotes import macro_quotes
from candlemill.sources.tables import OutputFolder
from candlemill.streaming.batches import AVAILABLE_NOW, Trigger, for_each_batch
from candlemill.streaming.candles import StitchedBars
from candlemill.streaming.features import FeatureFeed


class DecisionLog:
    """Joins incoming forecasts to static bars and logs one trading decision per bar and run."""

    _SCHEMA = (
        "symbol string, ts timestamp, run_ts timestamp, time_label string, price double, "
        "prediction string, confidence double, high_price double, low_price double"
    )

    def __init__(
        self, output: OutputFolder, load_bars: Callable[[], Series], rules: TradingRules
    ):
        """Open the log; if it is new, compute and persist the bars' 200-period EMA once."""
        self._output = output
        self._rules = rules
        self._log = output.table("decision_log", (), self._SCHEMA, DailyPartitioning())
        self._quarantine = output.table("quarantined_forecasts")
        self._bars = output.table("trend_bars", partitioning=DailyPartitioning())
        columns = [*BAR_KEY, *SIGNAL_PRICE_COLUMNS, "ema_200"]
        self._bars.start_as(
            lambda: add_indicators(load_bars(), ema(200)).rows().select(*columns)
        )

    def start(
        self, forecasts: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query; forecasts must arrive in ``forecast_id`` order."""
        return for_each_batch(
            forecasts, self._apply, self._output, "decision_log", trigger
        )

    def read(self) -> DataFrame:
        """Return all log entries written so far."""
        return self._log.read()

    def _apply(self, forecasts: DataFrame, version: int) -> None:
        valid = filter_valid_rows(forecasts, forecast_rules())
        bars = self._bars.at_times_of(valid)
        joined = checkpoint(KeyedFrame.of(valid, BAR_KEY).join(bars, "left").rows())
        match_rules = {"no_bar": col("close_price").isNotNull()}
        rejected = filter_invalid_rows(forecasts, forecast_rules())
        rejected = rejected.unionByName(
            filter_invalid_rows(joined, match_rules).select(*rejected.columns)
        )
        deduplicated = get_latest_per_key(
            filter_valid_rows(joined, match_rules),
            SIGNAL_KEY,
            bitwise_not("forecast_id"),
        )
        entries = log_records(decide(deduplicated, self._rules.gate))
        run_concurrently(
            forecasts.sparkSession,
            lambda: self._log.append_unseen(entries, SIGNAL_KEY, version),
            lambda: self._quarantine.append(rejected, version),
        )


class ScoredSignals:
    """Generates a signal per new bar with a pretrained model, excluding its training period."""

    _SCHEMA = (
        "symbol string, ts timestamp, close_price double, ema_200 double, p_down double, "
        "p_up double, prediction int, confidence double, direction string"
    )

    def __init__(
        self,
        output: OutputFolder,
        macro_df: DataFrame,
        model: DirectionModel,
        rules: TradingRules,
    ):
        self._output = output
        self._rules = rules
        self._model = model
        self._features = FeatureFeed(output, macro_df)
        self._log = output.table("bar_signals", schema=self._SCHEMA)

    def start(
        self, loads: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query; bars must arrive in ``load_id`` order."""
        return for_each_batch(loads, self._apply, self._output, "bar_signals", trigger)

    def read(self) -> DataFrame:
        """Return all signals written so far, including no-trade signals."""
        return self._log.read()

    def _apply(self, loads: DataFrame, version: int) -> None:
        scored = self._model.score(
            KeyedFrame.of(self._features.apply_loads(loads, version))
        )
        signals = decide(scored.where(col("ts") > col("train_end")), self._rules.gate)
        self._log.append(signals.select(*self._log.schema.names), version)


class RefittedSignals:
    """Runs the hourly job as a stream: merges fetched bars, refits and publishes signals.

    Each batch is one run. The run time is the latest ``fetched_at`` seen so far, so late fetches
    never move it backwards. The run is skipped if the batch changes no bars.
    """

    def __init__(
        self,
        output: OutputFolder,
        read_table: Callable[[str], DataFrame],
        settings: BoostingSettings = BoostingSettings(),
        rules: TradingRules = TradingRules(),
    ):
        """``read_table`` loads an input table by name and is called again on every run."""
        self._output = output
        self._rules = rules
        self._read_table = read_table
        self._settings = settings
        self._bars = StitchedBars(output, lambda: clean_bars(read_table("bar_history")))
        self._clock = output.table("fetch_clock", schema="fetched_at timestamp")

    def start(
        self, payloads: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query."""
        return for_each_batch(
            payloads, self._apply, self._output, "refitted_signals", trigger
        )

    def read(self) -> DataFrame:
        """Return the signals from the latest run."""
        return newest_signals(self._output)

    def _apply(self, payloads: DataFrame, version: int) -> None:
        fetch_times = self._clock.read(version).union(payloads.select("fetched_at"))
        latest_fetch = self._clock.replace(
            fetch_times.agg(F.max("fetched_at").alias("fetched_at")), version
        )
        self._bars.apply(payloads, version)
        if not self._bars.has_changed(version):
            return
        epoch_seconds = latest_fetch.select(unix_seconds("fetched_at")).first()[0]
        run_time = datetime.fromtimestamp(epoch_seconds, timezone.utc)

        def build_training_set() -> TrainingSet:
            bars = Series.of(
                materialize(self._bars.read(version + 1).select(*BAR_COLUMNS))
            )
            quotes = macro_quotes(self._read_table("macro_quotes"), run_time)
            return TrainingSet.build(bars, pivot_returns_by_time(quotes), self._rules)

        refit_and_publish(
            self._output,
            version,
            run_time,
            build_training_set,
            self._read_table("markets"),
            self._read_table("signal_log"),
            self._settings,
            self._rules,
        )
