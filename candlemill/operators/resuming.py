"""Incrementally compute each market's latest features from a resume point saved during training.

The resume point holds each market's last rows before a cutoff, plus the running indicator state.
It is built in the same pass as the training set and is valid only where its inputs are unchanged.
"""

import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lead,
    lit,
    struct,
    timestamp_micros,
    when,
)

from candlemill.execution import broadcast_if_small, checkpoint, run_concurrently
from candlemill.functions.times import SECOND
from candlemill.operators.bars import get_latest_bars, valid_loads
from candlemill.operators.features import (
    context_columns,
    continue_features,
    feature_indicators,
    stored_columns,
)
from candlemill.operators.indicators import Indicator, count_context_rows
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.macro import pivot_returns_by_time
from candlemill.operators.series import RunningAggregate
from candlemill.operators.stitch import stitch, build_stitched_series
from candlemill.operators.training import TrainingSet
from candlemill.rules import TradingRules
from candlemill.schemas import BAR_KEY, INDICATORS, SIGNAL_PRICE_COLUMNS
from candlemill.sources.candles import listed_candles, get_latest_fetches
from candlemill.sources.quotes import MACRO_SERIES, macro_quotes

# Much longer than a fetch's lookback window, so new candles rarely invalidate the resume point.
SETTLING_TIME = timedelta(days=14)

_RESUME_STATE = "resume_state"
_LAST_ID_COLUMNS = ("last_load_id", "last_quote_id")


class FeatureInputs:
    """The bar history, fetch payloads and raw macro quotes available to a run at ``run_time``."""

    def __init__(
        self,
        history: DataFrame,
        payloads: DataFrame,
        quotes: DataFrame,
        run_time: datetime,
    ):
        self._history = history
        self._payloads = payloads
        self._quotes = quotes
        self._run_time = run_time
        self._spark = history.sparkSession

    def training_set_and_point(
        self, rules: TradingRules
    ) -> tuple[TrainingSet, DataFrame]:
        """Build the training set and the resume point in a single pass over the history."""
        cutoff = lit(self._run_time - SETTLING_TIME)
        bars, macro, *last_ids = run_concurrently(
            self._spark,
            lambda: build_stitched_series(self._history, self._payloads),
            self._macro,
            lambda: _max_as_literal(self._history, "load_id"),
            lambda: _max_as_literal(self._quotes, "quote_id"),
        )
        training = TrainingSet.build(bars, macro, rules, _resume_state_before(cutoff))
        state_rows = training.bars.rows().dropna(subset=_RESUME_STATE)
        resume_point = state_rows.select(
            *BAR_KEY, *SIGNAL_PRICE_COLUMNS, *INDICATORS, f"{_RESUME_STATE}.*"
        ).withColumns(
            {
                "settled_until": cutoff,
                **dict(zip(_LAST_ID_COLUMNS, last_ids, strict=True)),
            }
        )
        return training, resume_point

    def newest_features(self, resume_point: DataFrame) -> DataFrame:
        """Return each market's latest feature row, matching the result of a full recompute.

        Only recent bars and new loads are read, except for markets whose saved state is stale.
        """
        metadata_df = resume_point.selectExpr(
            "unix_micros(settled_until) AS until", *_LAST_ID_COLUMNS
        )
        metadata, macro = run_concurrently(self._spark, metadata_df.first, self._macro)
        # A run that predates the resume point would see older quotes than it was built from.
        if (
            not metadata
            or metadata.until // SECOND > (self._run_time - SETTLING_TIME).timestamp()
        ):
            return _get_latest_features(
                resume_point.limit(0), stitch(self._history, self._payloads), macro
            )
        is_recent = col("ts") >= timestamp_micros(lit(metadata.until))
        recent = self._history.where(is_recent)
        stale_symbols = self._with_revised_bars(
            resume_point, ~is_recent, metadata.last_load_id
        ).union(
            self._with_revised_returns(
                resume_point, macro, ~is_recent, metadata.last_quote_id
            )
        )
        # Stale state is rare, so compute the features concurrently with the staleness check.
        is_up_to_date, incremental = run_concurrently(
            self._spark,
            stale_symbols.isEmpty,
            lambda: _get_latest_features(
                resume_point, stitch(recent, self._payloads), macro
            ),
        )
        if is_up_to_date:
            return incremental
        stale_symbols = broadcast_if_small(stale_symbols.distinct())
        history, payloads = (
            rows.join(stale_symbols, "symbol", "left_semi")
            for rows in (self._history, self._payloads)
        )
        recomputed = _get_latest_features(
            resume_point.limit(0), stitch(history, payloads), macro
        )
        return incremental.join(stale_symbols, "symbol", "left_anti").unionByName(
            recomputed
        )

    def _macro(self) -> DataFrame:
        return pivot_returns_by_time(macro_quotes(self._quotes, self._run_time))

    def _with_revised_bars(
        self, resume_point: DataFrame, is_settled: Column, last_id: int
    ) -> DataFrame:
        """Return symbols with pre-cutoff bars that were reloaded, or were or are now fetched live."""
        new_loads = valid_loads(self._history.where(col("load_id") > last_id)).select(
            *BAR_KEY
        )
        current_live = listed_candles(get_latest_fetches(self._payloads)).select(
            *BAR_KEY
        )
        saved_live = resume_point.where("origin = 'live'").select(*BAR_KEY)
        return (
            new_loads.union(current_live)
            .union(saved_live)
            .where(is_settled)
            .select("symbol")
        )

    def _with_revised_returns(
        self,
        resume_point: DataFrame,
        macro: DataFrame,
        is_settled: Column,
        last_id: int,
    ) -> DataFrame:
        """Return symbols whose forward-filled macro return at the resume point may be stale.

        Either the saved return has changed or no longer exists (e.g. its quote or the previous one
        was restated or expired), or a new quote may fall between that quote and the resume point.
        """
        new_quotes = macro_quotes(
            self._quotes.where(col("quote_id") > last_id), self._run_time
        )
        ts_range = struct(F.min("ts").alias("first"), F.max("ts").alias("last"))
        new_range = new_quotes.where(is_settled).agg(ts_range).scalar()
        rows = resume_point.where("is_last_saved").withColumn("new", new_range)
        stale_checks = []
        for prefix in MACRO_SERIES.values():
            ts_column = f"{prefix}_quoted_at"
            quoted_at = col(ts_column)
            current_return = col(f"{prefix}_quoted")
            rows = rows.join(
                macro.select(col("ts").alias(ts_column), current_return),
                ts_column,
                "left",
            )
            stale_checks.append(
                quoted_at.isNotNull()
                & ~current_return.eqNullSafe(col(f"{prefix}_return"))
            )
            has_newer_quote = quoted_at.isNull() | (col("new.last") > quoted_at)
            stale_checks.append(has_newer_quote & (col("new.first") <= col("ts")))
        return rows.where(reduce(operator.or_, stale_checks)).select("symbol")


def _resume_state_before(cutoff: Column) -> Indicator:
    """Build an indicator that adds resume state to each series' last rows before ``cutoff``."""
    lookback = count_context_rows(*feature_indicators())
    prefixes = MACRO_SERIES.values()
    last_quote_times = [
        RunningAggregate(
            f"{prefix}_quoted_at", when(isnotnull(f"{prefix}_quoted"), col("ts")), "max"
        )
        for prefix in prefixes
    ]
    base_columns = {*BAR_KEY, *SIGNAL_PRICE_COLUMNS, *INDICATORS}
    state = struct(
        *(name for name in stored_columns() if name not in base_columns),
        *(aggregate.name for aggregate in last_quote_times),
        "origin",
        (coalesce("_next_ts", cutoff) >= cutoff).alias("is_last_saved"),
    )
    should_save = (col("ts") < cutoff) & (coalesce("_far_ts", cutoff) >= cutoff)
    return Indicator(
        lambda w: {
            "_next_ts": lead("ts").over(w),
            "_far_ts": lead("ts", lookback).over(w),
        },
        after=lookback,
        running=tuple(last_quote_times),
        outputs={_RESUME_STATE: when(should_save, state)},
    )


def _max_as_literal(rows: DataFrame, column: str) -> Column:
    return lit(rows.agg(coalesce(F.max(column), lit(-(2**63)))).first()[0]).cast("long")


def _get_latest_features(
    resume_point: DataFrame, bars: KeyedFrame, macro: DataFrame
) -> DataFrame:
    """Return the features of each market's latest bar, falling back to its last saved row."""
    incremental = continue_features(
        resume_point.select(*context_columns()), bars, macro
    )
    last_saved = resume_point.where("is_last_saved").select(*stored_columns())
    return checkpoint(
        get_latest_bars(incremental.unionByName(last_saved), 1).drop("recency")
    )
