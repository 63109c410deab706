"""Model feature computation: full history, incremental updates and point-in-time replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from candlemill.execution import checkpoint, run_concurrently, materialize
from candlemill.operators.bars import get_latest_bars
from candlemill.operators.indicators import (
    IS_CONTEXT,
    Indicator,
    add_indicators,
    atr,
    count_context_rows,
    ema,
    fibonacci,
    cyclical_hour_encoding,
    macd,
    latest_row_flag,
    obv,
    rate_of_change,
    rsi,
    state_columns,
)
from candlemill.operators.keyed import KeyedFrame
from candlemill.operators.macro import forward_filled_returns, join_exact
from candlemill.operators.series import RunningAggregate, Series, count_prior_events
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, INDICATORS, OHLCV, POSITION
from candlemill.sources.candles import decode_candles

# The name and period of each return feature.
RETURN_PERIODS = {"return_1h": 1, "roc_4h": 4, "roc_24h": 24}
EMA_SPANS = (9, 21, 200)


def return_indicators() -> list[Indicator]:
    """Build the indicators for the one-bar return and the two rates of change."""
    return [rate_of_change(name, periods) for name, periods in RETURN_PERIODS.items()]


def feature_indicators() -> list[Indicator]:
    """Build the indicators that produce the 15 features, ``atr_14`` and ``ema_200``."""
    return [
        *return_indicators(),
        *map(ema, EMA_SPANS),
        atr(),
        cyclical_hour_encoding(),
        *forward_filled_returns(),
        fibonacci(),
        rsi(),
        obv(),
        macd(),
    ]


def add_features(bars: Series, macro: DataFrame, *extra: Indicator) -> Series:
    """Add all features, and any ``extra`` indicators in the same pass.

    ``macro`` is the lookup table from :func:`candlemill.operators.macro.pivot_returns_by_time`.
    """
    return add_indicators(join_exact(bars, macro), *feature_indicators(), *extra)


def stored_columns() -> list[str]:
    """Return the columns of an incremental feature table: bars, features and running state."""
    return list(
        dict.fromkeys(
            [*BAR_COLUMNS, *INDICATORS, *state_columns(*feature_indicators())]
        )
    )


def context_columns() -> list[str]:
    """Return the stored columns needed to compute features incrementally."""
    return [*BAR_COLUMNS, *state_columns(*feature_indicators())]


def get_feature_context(stored: DataFrame) -> DataFrame:
    """Return each symbol's trailing rows needed to compute features incrementally."""
    projected = stored.select(*context_columns())
    return get_latest_bars(projected, count_context_rows(*feature_indicators())).drop(
        "recency"
    )


def continue_features(
    context: DataFrame, new_bars: KeyedFrame, macro: DataFrame
) -> DataFrame:
    """Compute features for bars that follow their symbol's :func:`get_feature_context`, if any."""
    series = Series.of(
        new_bars.like(_prepend_context(context, new_bars.rows().select(*BAR_COLUMNS)))
    )
    features = add_indicators(
        join_exact(series, macro), *feature_indicators(), resume=True
    )
    return features.rows().select(*stored_columns())


def compute_feature_changes(
    stored: DataFrame, live: DataFrame, macro: DataFrame
) -> DataFrame:
    """Return the rows to ``insert``, ``update`` and ``delete`` for each symbol's live candles.

    Features are computed only for the live candles, resuming from the stored rows before the first.
    """
    live = checkpoint(live.select(*BAR_COLUMNS))
    cutoffs = live.groupBy("symbol").agg(F.min("ts").alias("cut_ts"))
    affected = KeyedFrame.of(stored).join(cutoffs).rows()
    before_cutoff = col("ts") < col("cut_ts")
    upserts = continue_features(
        get_feature_context(affected.where(before_cutoff)),
        KeyedFrame.bounded(live),
        macro,
    )
    stale_keys = affected.where(~before_cutoff).select(
        *BAR_KEY, lit(True).alias("existed")
    )
    change_kind = (
        when(col("existed").isNull(), "insert")
        .when(col("close_price").isNull(), "delete")
        .otherwise("update")
    )
    changes = upserts.join(stale_keys, list(BAR_KEY), "full")
    return changes.select(*stored_columns(), change_kind.alias("change_kind"))


def get_latest_with_indicators(bars: Series, *indicators: Indicator) -> DataFrame:
    """Return each series' latest bar, with ``indicators`` and the series length ``bar_count``."""
    df = add_indicators(bars, *indicators, latest_row_flag()).rows()
    return df.where("is_newest").withColumn("bar_count", col(POSITION) + 1)


def replay_fetches(bars: Series, payloads: DataFrame) -> DataFrame:
    """Return the last bar and its indicators for each fetch, as if it were merged into ``bars``.

    History is computed once. Each fetch then resumes from the few bars before its first candle, so
    the cost is O(history + candles) rather than O(history * fetches).
    """
    counter = Indicator(running=(RunningAggregate("bar_count", lit(1), "sum"),))
    indicators = [ema(200), atr(), rsi(), obv(), macd(), fibonacci(), counter]
    output_cols = [
        "bar_count",
        "ts",
        "close_price",
        "ema_200",
        "atr_14",
        "rsi_14",
        "obv",
    ]
    output_cols += ["macd_histogram", "dist_to_golden_pocket"]
    context_cols = ["ts", *OHLCV, *state_columns(*indicators)]

    computed = add_indicators(bars, *indicators, latest_row_flag()).rows()
    required_cols = dict.fromkeys(
        ["symbol", POSITION, "is_newest", *output_cols, *context_cols]
    )
    history, candles = run_concurrently(
        payloads.sparkSession,
        lambda: materialize(computed.select(*required_cols)),
        lambda: materialize(decode_candles(payloads).select("fetch_id", *BAR_COLUMNS)),
    )
    cutoffs = checkpoint(
        candles.groupBy("symbol", "fetch_id").agg(F.min("ts").alias("cut_ts"))
    )

    context = _get_rows_before_cutoffs(
        history, cutoffs, context_cols, count_context_rows(*indicators)
    )
    per_fetch = Series.of(
        KeyedFrame.bounded(_prepend_context(context, candles), ["fetch_id"])
    )
    with_live = add_indicators(
        per_fetch, *indicators, latest_row_flag(), resume=True
    ).rows()
    empty_fetches = (
        payloads.select("fetch_id", "symbol")
        .distinct()
        .join(cutoffs, "fetch_id", "left_anti")
    )
    without_live = (
        KeyedFrame.of(payloads)
        .like(empty_fetches)
        .join(history.where("is_newest"))
        .rows()
    )

    def project(df: DataFrame, used_live: bool) -> DataFrame:
        return df.select(
            "fetch_id", "symbol", lit(used_live).alias("used_live"), *output_cols
        )

    return project(with_live.where("is_newest"), True).unionByName(
        project(without_live, False)
    )


def _prepend_context(context: DataFrame, new_rows: DataFrame) -> DataFrame:
    return context.withColumn(IS_CONTEXT, lit(True)).unionByName(
        new_rows.withColumn(IS_CONTEXT, lit(False)), allowMissingColumns=True
    )


def _get_rows_before_cutoffs(
    history: DataFrame, cutoffs: DataFrame, columns: list[str], count: int
) -> DataFrame:
    """Return the last ``count`` history rows before each fetch's cutoff.

    Fetches with the same cutoff position share one array of those rows until the final join.
    """
    join_keys = ["symbol", "kept"]
    sizes = KeyedFrame.of(history.select("symbol").union(cutoffs.select("symbol")))
    offsets = count_prior_events(
        sizes.like(history), cutoffs, col("cut_ts"), "fetch_id", "kept"
    ).rows()
    offsets = checkpoint(offsets.where(col("kept") > 0))
    positions = sequence(greatest(col("kept") - count, lit(0)), col("kept") - 1)
    context_arrays = (
        offsets.select(*join_keys)
        .distinct()
        .withColumn(POSITION, explode(positions))
        .join(history, ["symbol", POSITION])
        .groupBy(*join_keys)
        .agg(collect_list(struct(*columns)).alias("rows"))
    )
    matched = KeyedFrame.of(offsets, join_keys).join(context_arrays).rows()
    return matched.select("fetch_id", "symbol", inline("rows"))
