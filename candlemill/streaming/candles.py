"""Bar tables built from the stream of exchange fetches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import checkpoint, run_concurrently
from candlemill.operators.keyed import KeyedFrame, get_latest_per_key
from candlemill.operators.series import RunningAggregate, Series
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from candlemill.sources.candles import (
    candles_by_symbol,
    get_failed_fetches,
    is_closed,
    listed_candles,
)
from candlemill.sources.partitions import DailyPartitioning
from candlemill.sources.tables import OutputFolder, Table
from candlemill.streaming.batches import AVAILABLE_NOW, Trigger, for_each_batch

_FETCHED_BAR_COLUMNS = (*BAR_COLUMNS, "fetch_id", "fetched_at")
_FETCHED_BAR_SCHEMA = f"{BAR_SCHEMA}, fetch_id bigint, fetched_at timestamp"


class ClosedCandles:
    """Appends the first-seen version of each closed candle, ignoring later revisions."""

    def __init__(self, output: OutputFolder):
        self._output = output
        self._candles = output.table(
            "closed_candles", (), _FETCHED_BAR_SCHEMA, DailyPartitioning()
        )

    def start(
        self, payloads: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query; fetches must arrive in ``fetch_id`` order."""
        closed_candles = listed_candles(payloads).where(is_closed())
        return for_each_batch(
            closed_candles, self._apply, self._output, "closed_candles", trigger
        )

    def read(self) -> DataFrame:
        """Read all closed candles ingested so far."""
        return self._candles.read()

    def _apply(self, closed_candles: DataFrame, version: int) -> None:
        dedup_priority = struct(bitwise_not("fetch_id"), "candle_no")
        candles = get_latest_per_key(closed_candles, BAR_KEY, dedup_priority).select(
            *_FETCHED_BAR_COLUMNS
        )
        self._candles.append_unseen(candles, BAR_KEY, version)


class StitchedBars:
    """A bar table in which each fetch replaces its symbol's bars from its first candle onward.

    Fetches are applied in fetch-time order, not arrival order. A bar is therefore retained if and
    only if no newer fetch has a candle at or before its timestamp.

    The table is partitioned by day. For each symbol, a batch scans only the partitions from its
    cutoff (the earliest incoming candle) to its last stored bar, so a fetch for a long-inactive
    symbol doesn't scan the days since that bar.
    """

    def __init__(self, output: OutputFolder, history: Callable[[], DataFrame]):
        """Open the table; if it is new, initialize it with the cleaned bars from ``history``."""
        self._output = output
        self._bars = output.table(
            "stitched_bars", BAR_KEY, _FETCHED_BAR_SCHEMA, DailyPartitioning()
        )
        self._failed = output.table(
            "quarantined_fetches", partitioning=DailyPartitioning("fetched_at")
        )
        cutoff_schema = (
            "symbol string, fetch_id bigint, fetched_at timestamp, ts timestamp"
        )
        self._cuts = output.table(
            "fetch_cuts", (), cutoff_schema, DailyPartitioning("fetched_at")
        )
        high_water_mark_schema = (
            "symbol string, last_ts timestamp, last_fetch timestamp"
        )
        self._ends = output.table("market_ends", ["symbol"], high_water_mark_schema)
        null_fetch_columns = {
            "fetch_id": lit(None).cast("long"),
            "fetched_at": lit(None).cast("timestamp"),
        }
        self._bars.start_as(
            lambda: history()
            .withColumns(null_fetch_columns)
            .select(*_FETCHED_BAR_COLUMNS)
        )
        self._ends.start_as(lambda: _get_high_water_marks(self._bars.read(before=1)))

    def start(
        self, payloads: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query."""
        return for_each_batch(
            payloads, self.apply, self._output, "stitched_bars", trigger
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the bars with their source ``fetch_id``, which is null for historical bars."""
        return self._bars.read(before).select(*BAR_COLUMNS, "fetch_id")

    def apply(self, payloads: DataFrame, version: int) -> None:
        """Apply one batch of fetches, committing its deletes and inserts in one atomic write."""
        spark = payloads.sparkSession
        failed_fetches = get_failed_fetches(payloads)
        batch_candles = _judged(candles_by_symbol(payloads), "candle_no")
        incoming, _ = run_concurrently(
            spark,
            lambda: checkpoint(
                batch_candles.where("survives").select(*_FETCHED_BAR_COLUMNS)
            ),
            lambda: self._failed.append_unseen(failed_fetches, ["fetch_id"], version),
        )
        cutoffs = incoming.groupBy("symbol", "fetch_id", "fetched_at").agg(
            F.min("ts").alias("ts")
        )
        resolved, _ = run_concurrently(
            spark,
            lambda: checkpoint(self._winners(incoming, version)),
            lambda: self._cuts.append(cutoffs, version),
        )
        # Superseded bars are written as tombstones with null values.
        values = (
            when(col("survives"), col(name)).alias(name)
            for name in _FETCHED_BAR_COLUMNS[2:]
        )
        changes = resolved.where("NOT (is_stored AND survives)").select(
            *BAR_KEY, *values
        )
        run_concurrently(
            spark,
            lambda: self._bars.upsert(changes, version, deleted=isnull("close_price")),
            lambda: self._ends.update_state(
                _get_high_water_marks(resolved.where("survives")), version
            ),
        )

    def has_changed(self, version: int) -> bool:
        """Check whether ``version`` inserted or deleted a bar, or changed a bar's values."""
        written = self._bars.read_version(version).select(*BAR_COLUMNS)
        previous = self._bars.at_times_of(written, before=version)
        return not written.join(previous, list(BAR_COLUMNS), "left_anti").isEmpty()

    def _winners(self, incoming: DataFrame, version: int) -> DataFrame:
        """Resolve incoming candles against stored bars from each symbol's cutoff onward.

        Returns the latest row per symbol and timestamp; ``survives`` flags those to retain.
        """
        bounds = incoming.groupBy("symbol").agg(
            F.min("ts").alias("cut_ts"), F.min("fetched_at").alias("oldest_fetch")
        )
        bounds = checkpoint(bounds.join(self._ends.read(version), "symbol"))

        def read_range(table: Table, start_column: str, end_column: str) -> DataFrame:
            scheme = table.partitioning
            rows = table.read(
                version,
                scheme.spanning(
                    bounds, scheme.number(start_column), scheme.number(end_column)
                ),
            )
            return KeyedFrame.of(rows).join(bounds).rows()

        bars, cutoffs = run_concurrently(
            incoming.sparkSession,
            lambda: read_range(self._bars, "cut_ts", "last_ts"),
            lambda: read_range(self._cuts, "oldest_fetch", "last_fetch"),
        )
        # A newer fetch with an earlier cutoff supersedes the batch, even if no bars overlap.
        superseding_cutoffs = cutoffs.where(
            "ts < cut_ts AND fetched_at >= oldest_fetch"
        )
        existing = bars.where("ts >= cut_ts").unionByName(
            superseding_cutoffs, allowMissingColumns=True
        )
        candidates = existing.select(
            *_FETCHED_BAR_COLUMNS, lit(True).alias("is_stored")
        ).unionByName(incoming.withColumn("is_stored", lit(False)))
        resolved = _judged(KeyedFrame.of(checkpoint(candidates)), "is_stored").dropna(
            subset="close_price"
        )
        return resolved.select(*_FETCHED_BAR_COLUMNS, "is_stored", "survives")


def _get_high_water_marks(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar and fetch times; the latest fetch is never superseded."""
    aggregations = F.max("ts").alias("last_ts"), F.max("fetched_at").alias("last_fetch")
    return bars.groupBy("symbol").agg(*aggregations)


def _judged(candidates: KeyedFrame, tiebreaker: str) -> DataFrame:
    """Keep the most recently fetched row per symbol and timestamp, and add a ``survives`` flag.

    The flag is false if a newer fetch has a row at an earlier timestamp.
    """
    fetch_order = struct("fetched_at", "fetch_id")
    series = Series.of(
        candidates.latest(["ts"], struct("fetched_at", "fetch_id", tiebreaker))
    )
    rows = series.running(RunningAggregate("newest_fetch", fetch_order, "max")).rows()
    return rows.withColumn("survives", fetch_order == col("newest_fetch"))
