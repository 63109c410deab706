"""Streaming evaluation of forecasts against incoming bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import checkpoint, run_concurrently
from candlemill.functions.validity import filter_valid_rows, forecast_rules
from candlemill.operators.bars import valid_loads
from candlemill.operators.evaluation import predicts_up
from candlemill.operators.indicators import Indicator, forward_label
from candlemill.operators.keyed import KeyedFrame, get_latest_per_key
from candlemill.operators.series import Series
from candlemill.operators.signals import join_forecasts_to_bars
from candlemill.rules import TradingRules
from candlemill.schemas import BAR_KEY
from candlemill.sources.partitions import DailyPartitioning
from candlemill.sources.tables import OutputFolder
from candlemill.streaming.batches import AVAILABLE_NOW, Trigger, for_each_batch

_DAILY_PARTITIONING = DailyPartitioning()
_HORIZON = TradingRules.horizon
# Multiplier applied to the search radius whenever too few neighbouring bars are found.
_WIDENING_FACTOR = 8


class ForecastOutcomes:
    """Upserts one outcome per forecast bar as late bars, corrections and new forecasts arrive.

    A stream-stream join won't work here: the six-bar horizon has no time bound, and the join can't
    retract rows. Both streams are instead stored in daily partitions. A new row involves only the
    six bars on either side of it, so a batch reads its own and adjacent partitions, widening the
    search only across gaps in a market's data. Late rows cost no more than on-time rows.
    """

    _SCHEMA = (
        "symbol string, ts timestamp, forecast_id bigint, p_up double, close_price double, "
        "future_close double, target int, is_correct boolean"
    )

    def __init__(self, output: OutputFolder):
        self._output = output
        self._loads = output.table("seen_closes", partitioning=_DAILY_PARTITIONING)
        self._forecasts = output.table(
            "seen_forecasts", partitioning=_DAILY_PARTITIONING
        )
        bounds_schema = "symbol string, first_ts timestamp, last_ts timestamp"
        self._ends = output.table("series_ends", ["symbol"], bounds_schema)
        self._outcomes = output.table(
            "forecast_outcomes", BAR_KEY, self._SCHEMA, _DAILY_PARTITIONING
        )

    def start(
        self, forecasts: DataFrame, loads: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a single query over both streams; events may arrive in any order."""
        events = valid_loads(loads, ["close_price"]).unionByName(
            filter_valid_rows(forecasts, forecast_rules()), allowMissingColumns=True
        )
        return for_each_batch(
            events, self._apply, self._output, "forecast_outcomes", trigger
        )

    def read(self) -> DataFrame:
        """Return the current outcomes; ``is_correct`` is null until six later bars exist."""
        return self._outcomes.read()

    def _apply(self, events: DataFrame, version: int) -> None:
        loads = events.select(*BAR_KEY, "close_price", "load_id").dropna()
        loads = get_latest_per_key(loads, BAR_KEY, "load_id")
        forecasts = events.select(*BAR_KEY, "forecast_id", "p_down", "p_up").dropna()
        run_concurrently(
            events.sparkSession,
            lambda: self._loads.append(loads, version),
            lambda: self._forecasts.append(forecasts, version),
            lambda: self._extend_series(events.dropna(subset="load_id"), version),
        )
        new_keys = events.select(*BAR_KEY).distinct()
        day_filter = (
            self._days_around(new_keys, version + 1)
            if self._loads.is_begun(version)
            else None
        )
        self._outcomes.upsert(self._judged(new_keys, day_filter, version + 1), version)

    def _extend_series(self, loads: DataFrame, version: int) -> None:
        stored_bounds = self._ends.read(version).join(
            _distinct_symbols(loads), "symbol", "left_semi"
        )
        by_symbol = stored_bounds.union(loads.select("symbol", "ts", "ts")).groupBy(
            "symbol"
        )
        agg_exprs = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
            "last_ts"
        )
        self._ends.update_state(by_symbol.agg(*agg_exprs), version)

    def _days_around(self, new_keys: DataFrame, before_version: int) -> Column:
        """Build a partition filter covering ``new_keys`` and six bars on either side of each."""
        day = col("day")
        first_day = _DAILY_PARTITIONING.number("first_ts")
        last_day = _DAILY_PARTITIONING.number("last_ts")
        new_days = new_keys.select(
            "symbol", _DAILY_PARTITIONING.number("ts").alias("day")
        ).distinct()
        pending = new_days.join(self._ends.read(before_version), "symbol").where(
            day.between(first_day, last_day)
        )
        pending = checkpoint(pending)
        day_filter = lit(False)
        radius = 1
        while not pending.isEmpty():
            start = greatest(day - radius, first_day)
            end = least(day + radius, last_day)
            range_filter = _DAILY_PARTITIONING.spanning(pending, start, end)
            loads = self._loads.read(before_version, range_filter).withColumn(
                "day", _DAILY_PARTITIONING.number("ts")
            )
            counts = loads.groupBy("symbol", "day").agg(
                count_distinct("ts").alias("bars")
            )
            has_earlier = (day - radius <= first_day) | _has_enough_bars(-radius, -1)
            has_later = (day + radius >= last_day) | _has_enough_bars(1, radius)
            joined = pending.join(counts, ["symbol", "day"], "full")
            flagged = joined.withColumn("is_sure", has_earlier & has_later).dropna(
                subset="first_ts"
            )
            pending = checkpoint(flagged.where("NOT is_sure").select(*pending.columns))
            day_filter = day_filter | range_filter
            radius = radius * _WIDENING_FACTOR
        return day_filter

    def _judged(
        self, new_keys: DataFrame, day_filter: Column | None, before_version: int
    ) -> DataFrame:
        """Compute outcomes for the bars in ``new_keys`` and the six bars preceding each.

        The selected partitions need not be contiguous, as they include the next six bars of
        every affected bar.
        """
        flagged = new_keys.withColumn("is_new", lit(True))
        loads = KeyedFrame.of(self._loads.read(before_version, day_filter)).join(
            _distinct_symbols(new_keys)
        )
        loads = loads.transform(lambda df: df.join(flagged, list(BAR_KEY), "left"))
        affected_indicator = Indicator(
            lambda w: {"is_affected": F.max("is_new").over(w.rowsBetween(0, _HORIZON))},
            after=_HORIZON,
        )
        joined = join_forecasts_to_bars(
            self._forecasts.read(before_version, day_filter),
            Series.of(loads.latest(["ts"], "load_id")),
            [forward_label(), affected_indicator],
        )
        target = when(col("future_close").isNotNull(), col("target"))
        outcome_columns = {
            "target": target,
            "is_correct": predicts_up() == (target == 1),
        }
        outcomes = joined.rows().where("is_affected").withColumns(outcome_columns)
        return outcomes.select(*self._outcomes.schema.names)


def _distinct_symbols(df: DataFrame) -> DataFrame:
    return df.select("symbol").distinct()


def _has_enough_bars(start_offset: int, end_offset: int) -> Column:
    """Check for at least six ``bars`` between the day offsets, given one row per symbol and day."""
    window = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rangeBetween(start_offset, end_offset)
    )
    return zeroifnull(F.sum("bars").over(window)) >= _HORIZON
