"""Incremental computation of model features for new bars, without reprocessing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, collect_list, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import checkpoint, run_concurrently
from candlemill.functions.validity import bar_rules, filter_invalid_rows
from candlemill.operators.bars import valid_loads
from candlemill.operators.features import (
    context_columns,
    continue_features,
    get_feature_context,
    stored_columns,
)
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.series import RunningAggregate, Series
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, INDICATORS
from candlemill.sources.tables import OutputFolder
from candlemill.streaming.batches import AVAILABLE_NOW, Trigger, for_each_batch


class FeatureFeed:
    """Maintains an append-only feature table with one row per in-order bar.

    Per-symbol state is bounded: it holds the last 71 bars and the running indicator values, and
    is rewritten only when a newer bar arrives for that symbol. Features are computed by the same
    code as in the batch pipeline.
    """

    def __init__(self, output: OutputFolder, macro_df: DataFrame):
        self._output = output
        self._macro = macro_df
        self._features = output.table(
            "streamed_features", schema=_build_schema(stored_columns())
        )
        bar_schema = _build_schema(context_columns())
        state_schema = (
            f"symbol string, reached timestamp, bars array<struct<{bar_schema}>>"
        )
        self._state = output.table("feature_state", ["symbol"], state_schema)
        self._set_aside = output.table("set_aside_loads")

    def start_from_loads(
        self, loads: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query on raw bars, which must arrive in ``load_id`` order."""
        return for_each_batch(
            loads, self.apply_loads, self._output, "features", trigger
        )

    def read(self) -> DataFrame:
        """Return all feature rows written so far."""
        return self._features.read().select(*BAR_KEY, "close_price", *INDICATORS)

    def apply_loads(self, loads: DataFrame, version: int) -> DataFrame:
        """Process a batch of raw bars, quarantining invalid rows, late rows and corrections."""
        state = self._state_of(loads, version)
        flagged = checkpoint(_flag_in_order_loads(loads, state))
        stale = flagged.where(~col("advances")).withColumn("reason", lit("not_newer"))
        rejected = filter_invalid_rows(loads, bar_rules()).unionByName(
            stale.drop("advances")
        )
        features, _ = run_concurrently(
            loads.sparkSession,
            lambda: self._advance(flagged.where("advances"), state, version),
            lambda: self._set_aside.append(rejected, version),
        )
        return features

    def apply_bars(self, bars: DataFrame, version: int) -> DataFrame:
        """Process a batch of bars newer than all previous ones and return their feature rows."""
        return self._advance(bars, self._state_of(bars, version), version)

    def _advance(self, bars: DataFrame, state: DataFrame, version: int) -> DataFrame:
        context = _filter_by_symbols(state, bars).select(inline("bars"))
        features = continue_features(context, KeyedFrame.of(bars), self._macro)
        written = self._features.append(features, version)
        new_context = get_feature_context(
            context.unionByName(written.select(*context.columns))
        )
        bars_array = collect_list(struct(*context.columns)).alias("bars")
        state = new_context.groupBy("symbol").agg(
            F.max("ts").alias("reached"), bars_array
        )
        self._state.update_state(state, version)
        return written

    def _state_of(self, df: DataFrame, version: int) -> DataFrame:
        """Read the stored state for the symbols in ``df``, merging it only once per batch."""
        state = self._state.read(version)
        return (
            checkpoint(_filter_by_symbols(state, df))
            if self._state.is_begun(version)
            else state
        )


def _filter_by_symbols(state: DataFrame, df: DataFrame) -> DataFrame:
    return state.join(df.select("symbol").distinct(), "symbol", "left_semi")


def _flag_in_order_loads(loads: DataFrame, state: DataFrame) -> DataFrame:
    """Return valid loads; ``advances`` flags those newer than all prior loads of their symbol."""
    valid = (
        KeyedFrame.of(loads)
        .like(valid_loads(loads))
        .join(state.select("symbol", "reached"), "left")
    )
    # Break timestamp ties by lowest load_id, so a reloaded bar is never treated as new.
    rank = struct("ts", bitwise_not("load_id"))
    ranked = (
        Series.of(valid, ["load_id"])
        .running(RunningAggregate("leader", rank, "max"))
        .rows()
    )
    is_new = col("reached").isNull() | (col("ts") > col("reached"))
    is_in_order = is_new & (rank == col("leader"))
    return ranked.select("load_id", *BAR_COLUMNS, is_in_order.alias("advances"))


def _build_schema(columns: list[str]) -> str:
    types = {"symbol": "string", "ts": "timestamp"}
    return ", ".join(f"{name} {types.get(name, 'double')}" for name in columns)
