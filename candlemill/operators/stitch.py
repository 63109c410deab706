"""Merge each market's latest live candles into its history.

The earliest live candle sets the market's cutoff. History at or after the cutoff is dropped, even
where no candle replaces it, so that future-dated bars don't persist. If the latest fetch returned
no candles, the market keeps its history; there is no fallback to an older fetch.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from candlemill.functions.times import as_utc
from candlemill.operators.bars import valid_loads
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.quality import has_conflicting_values
from candlemill.operators.series import Series
from candlemill.schemas import BAR_KEY, OHLCV
from candlemill.sources.candles import (
    is_well_formed,
    listed_candles,
    get_latest_fetches,
)


def stitch(
    history: DataFrame, payloads: DataFrame, value_cols: Sequence[str] = OHLCV
) -> KeyedFrame:
    """Merge historical bars with fetched live candles; ``origin`` records each bar's source."""
    is_retained = _is_live() | col("cut_ts").isNull() | (col("ts") < col("cut_ts"))
    return (
        _union_history_and_live(history, payloads, value_cols)
        .where(is_retained)
        .latest(["ts"], "load_id")
        .transform(lambda df: df.select(*BAR_KEY, *value_cols, "origin"))
    )


def build_stitched_series(
    history: DataFrame, payloads: DataFrame, value_cols: Sequence[str] = OHLCV
) -> Series:
    """Return the output of :func:`stitch` as ordered series."""
    return Series.of(stitch(history, payloads, value_cols))


def audit_stitch(
    history: DataFrame, payloads: DataFrame, run_time: datetime
) -> DataFrame:
    """Count the bars kept, replaced and dropped per symbol, and flag stale results."""
    is_stored = col("is_stored")
    is_live = col("is_live")
    is_before_cutoff = coalesce(col("ts") < col("cut_ts"), lit(True))
    count_conditions = {
        "live_bars": is_live,
        "kept_bars": is_stored & is_before_cutoff,
        "replaced_bars": is_stored & is_live,
        "lost_bars": is_stored & ~is_live & ~is_before_cutoff,
        "changed_bars": col("differs"),
    }

    def summarize(df: DataFrame) -> DataFrame:
        bar_flags = df.groupBy(*BAR_KEY, "cut_ts").agg(
            bool_or(~_is_live()).alias("is_stored"),
            bool_or(_is_live()).alias("is_live"),
            has_conflicting_values().alias("differs"),
        )
        return bar_flags.groupBy("symbol", "cut_ts").agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.max(when(is_live | is_before_cutoff, col("ts"))).alias("newest_ts"),
        )

    bars = _union_history_and_live(history, payloads, OHLCV).latest(
        ["ts", "origin"], "load_id"
    )
    fetches = get_latest_fetches(payloads).select(
        "symbol", is_well_formed().alias("worked")
    )
    fetch_state = (
        when(col("worked").isNull(), "none")
        .when(~col("worked"), "failed")
        .when(col("cut_ts").isNull(), "empty")
        .otherwise("ok")
    )
    is_stale = col("newest_ts") < lit(as_utc(run_time) - timedelta(hours=1))
    symbol_stats = bars.transform(summarize).rows()
    return symbol_stats.join(fetches, "symbol", "full").select(
        "symbol",
        fetch_state.alias("fetch_state"),
        "cut_ts",
        *(coalesce(name, lit(0)).alias(name) for name in count_conditions),
        "newest_ts",
        coalesce(is_stale, lit(True)).alias("is_stale"),
    )


def _is_live() -> Column:
    return col("origin") == "live"


def _union_history_and_live(
    history: DataFrame, payloads: DataFrame, value_cols: Sequence[str]
) -> KeyedFrame:
    """Union valid historical and live rows, and add each symbol's ``cut_ts``.

    The small/large key split counts only history, since a symbol's live candles come from one row.
    """

    def extract_live_candles(fetches: DataFrame) -> DataFrame:
        return listed_candles(get_latest_fetches(fetches)).select(
            *BAR_KEY,
            *value_cols,
            col("candle_no").alias("load_id"),
            lit("live").alias("origin"),
        )

    valid_history = KeyedFrame.of(history).transform(
        lambda loads: valid_loads(loads, value_cols).withColumn(
            "origin", lit("history")
        )
    )
    combined = valid_history.union(
        valid_history.like(payloads).transform(extract_live_candles)
    )
    return combined.with_totals({"cut_ts": F.min(when(_is_live(), col("ts")))})
