"""Streaming aggregation of trade ticks into candles."""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, unix_micros
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import broadcast_if_small, run_concurrently
from candlemill.functions.times import (
    HOUR,
    SECOND,
    floor_hours,
    hours_since_epoch,
    micros_between,
)
from candlemill.functions.validity import (
    filter_valid_rows,
    filter_invalid_rows,
    tick_rules,
)
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.ticks import (
    CANDLE_COLUMNS,
    MAX_DELAY_SECONDS,
    TICK_COLUMNS,
    TICK_ORDER,
    candle_aggregates,
    build_hourly_candles,
)
from candlemill.schemas import BAR_KEY, INPUT_SCHEMAS, OHLCV
from candlemill.sources.partitions import EPOCH_HOUR, HourlyPartitioning
from candlemill.sources.tables import OutputFolder
from candlemill.streaming.batches import AVAILABLE_NOW, Trigger, for_each_batch

_VALUE_FIELDS = ", ".join([*(f"{name} double" for name in OHLCV), "tick_count bigint"])
# Sentinel epoch hour, greater than that of any timestamp.
_NEVER = 1 << 40


class HourlyBars:
    """Appends each hourly candle once, when the watermark reaches the end of its hour.

    The watermark is ``min(max(ts), max(received_at))`` over accepted ticks, minus two hours. A
    watermark on ``ts`` alone would let one future-dated tick close hours that can still receive
    on-time ticks. Ticks are buffered until their hour is finalized, so when they are processed in
    arrival order the result is independent of batch boundaries. Every tick is aggregated, buffered
    or quarantined.

    The buffer table is partitioned by hour, and a batch reads only the partitions it finalizes.
    Finalized ticks are removed at the next compaction.
    """

    def __init__(self, output: OutputFolder):
        self._output = output
        self._trades = output.table(
            "waiting_ticks", (), INPUT_SCHEMAS["ticks"], HourlyPartitioning()
        )
        self._set_aside = output.table("set_aside_ticks")
        self._clocks = output.table(
            "feed_clocks", schema="ts timestamp, received_at timestamp"
        )
        self._bars = output.table(
            "hourly_bars", schema=f"symbol string, ts timestamp, {_VALUE_FIELDS}"
        )

    def start(
        self,
        ticks: DataFrame,
        trigger: Trigger = AVAILABLE_NOW,
        then: Callable[[DataFrame, int], Any] | None = None,
    ) -> StreamingQuery:
        """Start the query; ``then`` is called with each batch's finalized candles and version."""
        process_batch = partial(self._apply, then=then)
        return for_each_batch(
            ticks, process_batch, self._output, "hourly_bars", trigger
        )

    def read(self) -> DataFrame:
        """Return the candles finalized so far."""
        return self._bars.read()

    def pending(self) -> DataFrame:
        """Return partial candles for the hours that are still open."""
        version = self._clocks.next_number()
        return _candles(self._waiting(self._first_open_hour(version), _NEVER, version))

    def _apply(self, ticks: DataFrame, version: int, then: Callable | None) -> None:
        spark = ticks.sparkSession
        start_hour = self._first_open_hour(version)
        rules = {
            **tick_rules(),
            "too_late": micros_between("ts", "received_at")
            <= MAX_DELAY_SECONDS * SECOND,
            # Only out-of-order ticks can fail this rule.
            "hour_finished": _is_at_or_after(start_hour),
        }
        valid = filter_valid_rows(ticks, rules)
        time_columns = self._clocks.schema.names
        timestamps = self._clocks.read(version).union(valid.select(*time_columns))
        self._clocks.replace(
            timestamps.agg(*(F.max(name).alias(name) for name in time_columns)), version
        )
        end_hour = self._first_open_hour(version + 1)
        finalized_ticks = self._waiting(start_hour, end_hour, version).unionByName(
            valid.where(~_is_at_or_after(end_hour))
        )
        written, *_ = run_concurrently(
            spark,
            lambda: self._bars.append(_candles(finalized_ticks), version),
            lambda: self._trades.append(
                valid.where(_is_at_or_after(end_hour)), version
            ),
            lambda: self._set_aside.append(filter_invalid_rows(ticks, rules), version),
        )
        if start_hour < end_hour and self._trades.is_fragmented():
            self._trades.compact(lambda df: df.where(_is_at_or_after(end_hour)))
        if then:
            then(written, version)

    def _first_open_hour(self, before_version: int) -> int:
        """Return the first epoch hour not finalized by batches prior to ``before_version``."""
        min_time = F.min(least("ts", "received_at"))
        progress_micros = (
            self._clocks.read(before_version).agg(unix_micros(min_time)).first()[0]
        )
        return (
            -_NEVER
            if progress_micros is None
            else (progress_micros - MAX_DELAY_SECONDS * SECOND) // HOUR
        )

    def _waiting(
        self, start_hour: int, end_hour: int, before_version: int
    ) -> DataFrame:
        return self._trades.read(
            before_version, col(EPOCH_HOUR).between(start_hour, end_hour - 1)
        )


class OpenCandles:
    """Maintains each symbol's latest open candle, regardless of tick arrival order.

    No watermark is used, because an illiquid market's latest hour may be days old and still
    receive ticks.
    """

    def __init__(self, output: OutputFolder):
        self._output = output
        self._trades = output.table(
            "counted_ticks", partitioning=HourlyPartitioning("hour")
        )
        self._candles = output.table(
            "open_candles",
            ["symbol"],
            f"symbol string, ts timestamp, last_tick_ts timestamp, {_VALUE_FIELDS}",
        )

    def start(
        self, ticks: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query."""
        valid = filter_valid_rows(ticks, tick_rules()).select(*TICK_COLUMNS)
        return for_each_batch(valid, self._apply, self._output, "open_candles", trigger)

    def read(self) -> DataFrame:
        """Return the current candle for each symbol."""
        return self._candles.read()

    def _apply(self, ticks: DataFrame, version: int) -> None:
        latest_times = ticks.groupBy("symbol").agg(F.max("ts").alias("ts"))
        stored_candles = self._candles.read(version).join(
            latest_times, "symbol", "left_semi"
        )
        timestamps = latest_times.union(stored_candles.select(*BAR_KEY))
        open_hours = timestamps.groupBy("symbol").agg(
            floor_hours(F.max("ts")).alias("hour")
        )
        joined = KeyedFrame.of(ticks).join(broadcast_if_small(open_hours)).rows()
        current_ticks = joined.where(col("ts") >= col("hour")).distinct()

        new_ticks = self._trades.append_unseen(current_ticks, TICK_ORDER, version)
        affected_keys = broadcast_if_small(
            new_ticks.select("symbol", "hour").distinct()
        )
        stored_ticks = self._trades.at_times_of(affected_keys, version + 1)
        candles = (
            stored_ticks.join(affected_keys, ["symbol", "hour"], "left_semi")
            .groupBy("symbol", "hour")
            .agg(F.max("ts").alias("last_tick_ts"), *candle_aggregates())
        )
        self._candles.update_state(candles.withColumnRenamed("hour", "ts"), version)
        if self._trades.is_fragmented():
            self._trades.compact(self._of_open_hours)

    def _of_open_hours(self, ticks: DataFrame) -> DataFrame:
        open_hours = self._candles.read().select("symbol", col("ts").alias("open_hour"))
        return (
            KeyedFrame.of(ticks)
            .join(open_hours)
            .rows()
            .where("hour = open_hour")
            .select(*ticks.columns)
        )


def _is_at_or_after(epoch_hour: int) -> Column:
    return hours_since_epoch("ts") >= epoch_hour


def _candles(ticks: DataFrame) -> DataFrame:
    return build_hourly_candles(ticks).select(*CANDLE_COLUMNS)
