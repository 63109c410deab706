"""Ordered computations over series of any length.

A series that fits in one block uses ordinary window functions after a single shuffle. A longer
series is indexed with a range-partitioned sort and split into fixed-size blocks, which are
processed in parallel:

* bounded windows use boundary rows replicated from the adjacent blocks;
* running aggregates and exponential averages are pre-aggregated per block, and each block is then
  initialized with the state carried over from the preceding blocks.

Both paths give the same results, with no limit on series length and no truncated history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from candlemill.execution import (
    broadcast_if_small,
    materialize,
    repartition_across_cluster,
)
from candlemill.operators.keyed import KeyedFrame, apply_per_group
from candlemill.operators.smoothing import (
    IS_BLOCK_START,
    Held,
    Step,
    block_ends,
    propagate_block_state,
    prior,
    read_ahead,
    smooth,
)
from candlemill.schemas import BLOCK, POSITION
from candlemill.settings import BLOCK_ROWS, block_rows, get_read_ahead_bytes

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

_MIN_BLOCK_ROWS = 25_000


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative sum, max or last of the non-null ``value``s, including the current row."""

    name: str
    value: Column
    kind: Literal["sum", "max", "last"]

    def accumulate(self, value: Column, window: WindowSpec) -> Column:
        """Aggregate ``value`` over an ordered window frame."""
        if self.kind == "last":
            return last(value, ignorenulls=True).over(window)
        return (F.sum(value) if self.kind == "sum" else F.max(value)).over(window)

    def total(self) -> Column:
        """Aggregate a whole block without requiring its rows to be sorted."""
        if self.kind == "last":
            return max_by(self.value, when(self.value.isNotNull(), col(POSITION)))
        return F.sum(self.value) if self.kind == "sum" else F.max(self.value)

    def merge(self, earlier: Column, later: Column) -> Column:
        """Merge the partial aggregates of two adjacent row ranges; either may be null."""
        if self.kind == "sum":
            return coalesce(earlier + later, earlier, later)
        return (
            greatest(earlier, later) if self.kind == "max" else coalesce(later, earlier)
        )


@dataclass(frozen=True)
class Series:
    """Rows uniquely ordered within each key, with a zero-based index in the ``POSITION`` column.

    The last two fields apply to the blocks of long series: ``has_copies`` means they contain rows
    replicated from adjacent blocks, and ``is_gathered`` means each is already in one partition.
    """

    parts: KeyedFrame
    order: tuple[str, ...]
    block_rows: int
    has_copies: bool = False
    is_gathered: bool = False

    @classmethod
    def of(
        cls, frame: KeyedFrame | DataFrame, order_cols: Sequence[str] = ("ts",)
    ) -> Series:
        """Order the rows within each key; a plain DataFrame is keyed by ``symbol``."""
        keyed = frame if isinstance(frame, KeyedFrame) else KeyedFrame.of(frame)
        block_size = _block_size(keyed)
        row_number = F.row_number().over(
            Window.partitionBy(*keyed.key).orderBy(*order_cols)
        )
        parts = keyed.transform(
            lambda small: small.withColumn(POSITION, row_number.cast("long") - 1),
            lambda large: add_row_positions(large, keyed.key, order_cols).withColumn(
                BLOCK, _block_index(block_size)
            ),
        )
        return cls(parts, tuple(order_cols), block_size)

    def blocks(self) -> KeyedFrame:
        """Return the rows without replicas; long series keep their ``BLOCK`` column."""
        if not self.has_copies:
            return self.parts
        is_original = col(BLOCK) == _block_index(self.block_rows)
        return self.parts.transform(
            lambda small: small, lambda large: large.where(is_original)
        )

    def keyed(self) -> KeyedFrame:
        """Return the rows, still split by key size, for aggregation or reordering."""
        return self.blocks().transform(
            lambda small: small, lambda large: large.drop(BLOCK)
        )

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return self.keyed().rows()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a transformation that processes each row independently."""
        return replace(self, parts=self.parts.transform(func))

    def keep(self, *columns: Column | str) -> Series:
        """Select the key columns, the ordering columns and ``columns``."""
        selected_cols = [*self.parts.key, *self.order, POSITION, *columns]
        parts = self.parts.transform(
            lambda small: small.select(*selected_cols),
            lambda large: large.select(*selected_cols, BLOCK),
        )
        return replace(self, parts=parts)

    def settled(self) -> Series:
        """Materialize the long series so that later multi-pass steps don't recompute them."""
        parts = self.blocks().transform(lambda small: small, materialize)
        return Series(parts, self.order, self.block_rows)

    def windowed(
        self, build_columns: WindowColumns, before: int = 0, after: int = 0
    ) -> Series:
        """Add window expressions that look at most ``before`` rows back and ``after`` ahead."""
        self._require_block_above(max(before, after))

        def compute_within_blocks(df: DataFrame) -> DataFrame:
            return df.withColumns(build_columns(self._window(df)))

        def compute_across_blocks(df: DataFrame) -> DataFrame:
            first_block = greatest(
                floor((col(POSITION) - after) / self.block_rows), lit(0)
            )
            last_block = floor((col(POSITION) + before) / self.block_rows)
            replicated = df.withColumn(
                BLOCK, explode(sequence(first_block, last_block))
            )
            return compute_within_blocks(self._gather(replicated))

        parts = self.blocks().transform(compute_within_blocks, compute_across_blocks)
        return replace(self, parts=parts, has_copies=True, is_gathered=True)

    def running(self, *aggregates: RunningAggregate) -> Series:
        """Add cumulative aggregates computed from the start of each series."""
        key = self.parts.key

        def compute_within_blocks(df: DataFrame) -> DataFrame:
            window = self._window(df).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return df.withColumns(
                {a.name: a.accumulate(a.value, window) for a in aggregates}
            )

        def compute_across_blocks(df: DataFrame) -> DataFrame:
            block_window = Window.partitionBy(*key).orderBy(BLOCK)
            preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
            totals = df.groupBy(*key, BLOCK).agg(
                *(a.total().alias(a.name) for a in aggregates)
            )
            carry_struct = struct(
                *(
                    a.accumulate(col(a.name), preceding_blocks).alias(a.name)
                    for a in aggregates
                )
            )
            carry_df = broadcast_if_small(
                totals.select(*key, BLOCK, carry_struct.alias("_carry"))
            )
            merged = {
                a.name: a.merge(col("_carry")[a.name], col(a.name)) for a in aggregates
            }
            joined = compute_within_blocks(self._gather_once(df)).join(
                carry_df, [*key, BLOCK]
            )
            return joined.withColumns(merged).drop("_carry")

        parts = self.blocks().transform(compute_within_blocks, compute_across_blocks)
        return replace(self, parts=parts, has_copies=False, is_gathered=True)

    def smoothed(self, *steps: Step) -> Series:
        """Add exponential averages, computing them together in one Arrow pass.

        A series resumes from earlier state if its first row provides it in ``prior`` columns.
        """
        self._require_block_above(max(step.ready_at for step in steps))
        key, block_size = self.parts.key, self.block_rows
        names = [step.name for step in steps]
        state_cols = {*names, *map(prior, names)}

        def compute_within_blocks(df: DataFrame) -> DataFrame:
            passthrough_cols = [name for name in df.columns if name not in state_cols]
            return self._through_arrow(df, smooth, steps, passthrough_cols)

        def compute_across_blocks(df: DataFrame) -> DataFrame:
            df = self._gather_once(df)
            held_steps = [step for step in steps if isinstance(step, Held)]
            sources = {step.source for step in steps} | {
                step.when for step in held_steps
            }
            required_cols = {
                *key,
                *self.order,
                BLOCK,
                POSITION,
                *sources,
                *map(prior, names),
            }
            projected = df.select(
                *(name for name in df.columns if name in required_cols)
            )
            all_steps = [*steps, *(step.position for step in held_steps)]
            end_states = self._through_arrow(
                projected, block_ends, all_steps, [*key, BLOCK]
            )
            carry_df = apply_per_group(
                end_states,
                key,
                lambda table: propagate_block_state(table, steps, block_size),
                end_states.schema,
            ).select(
                *key, (col(BLOCK) + 1).alias(BLOCK), struct(*names).alias("_carry")
            )
            priors = {prior(name): col("_carry")[name] for name in names}
            for prior_col in set(priors) & set(df.columns):
                priors[prior_col] = coalesce(priors[prior_col], prior_col)
            joined = df.join(broadcast_if_small(carry_df), [*key, BLOCK], "left")
            return compute_within_blocks(joined.withColumns(priors).drop("_carry"))

        return Series(
            self.blocks().transform(compute_within_blocks, compute_across_blocks),
            self.order,
            block_size,
        )

    def _partition(self, df: DataFrame) -> list[str]:
        return [*self.parts.key, BLOCK] if BLOCK in df.columns else [*self.parts.key]

    def _window(self, df: DataFrame) -> WindowSpec:
        return Window.partitionBy(*self._partition(df)).orderBy(*self.order)

    def _gather(self, df: DataFrame) -> DataFrame:
        return repartition_across_cluster(df, [*self.parts.key, BLOCK])

    def _gather_once(self, df: DataFrame) -> DataFrame:
        return df if self.is_gathered else self._gather(df)

    def _require_block_above(self, period: int) -> None:
        if self.parts.large is not None and period >= self.block_rows:
            raise ValueError(
                f"a period of {period} rows needs longer blocks than {self.block_rows}"
                f" (see {BLOCK_ROWS})"
            )

    def _through_arrow(
        self,
        df: DataFrame,
        kernel: Callable,
        steps: Sequence[Step],
        passthrough_cols: list[str],
    ) -> DataFrame:
        step_fields = [StructField(step.name, DoubleType()) for step in steps]
        schema = StructType(
            [*(df.schema[name] for name in passthrough_cols), *step_fields]
        ).toNullable()
        buffer_bytes = get_read_ahead_bytes(df.sparkSession)
        # The window also forces Spark to co-locate each block's rows in one partition.
        return (
            df.withColumn(IS_BLOCK_START, lag(POSITION).over(self._window(df)).isNull())
            .sortWithinPartitions(*self._partition(df), *self.order)
            .mapInArrow(
                lambda batches: kernel(
                    read_ahead(batches, buffer_bytes), steps, passthrough_cols
                ),
                schema,
            )
        )


def count_prior_events(
    events: KeyedFrame,
    probes: DataFrame,
    as_of: Column,
    tiebreak_col: str,
    count_col: str,
    *value_cols: str,
) -> KeyedFrame:
    """For each probe row, count the same-key ``events`` with ``ts`` strictly before ``as_of``.

    Also adds ``value_cols`` from the latest of those events, making this an as-of join. A null
    ``as_of`` sorts after all events, and ``tiebreak_col`` distinguishes probes within a key. Probes
    and events are unioned into one series to avoid a pairwise join. That series uses the same
    small/large split as ``events``, so a key with very many probes must be marked as large there.
    """
    key = events.key
    probe_struct = struct(*(column for column in probes.columns if column not in key))
    probe_rows = probes.select(
        *key,
        as_of.isNull().alias("_never"),
        as_of.alias("_time"),
        lit(0).alias("_is_event"),
        col(tiebreak_col).alias("_tie"),
        probe_struct.alias("_probe"),
    )
    event_rows = events.rows().select(
        *key,
        lit(False).alias("_never"),
        col("ts").alias("_time"),
        lit(1).alias("_is_event"),
        *value_cols,
    )
    combined = events.like(probe_rows.unionByName(event_rows, allowMissingColumns=True))
    last_values = (
        RunningAggregate(column, col(column), "last") for column in value_cols
    )
    return (
        Series.of(combined, ["_never", "_time", "_is_event", "_tie"])
        .running(RunningAggregate(count_col, col("_is_event"), "sum"), *last_values)
        .keyed()
        .transform(
            lambda df: df.where("_is_event = 0").select(
                *key, "_probe.*", count_col, *value_cols
            )
        )
    )


def add_row_positions(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``POSITION`` using a range-partitioned sort and per-partition offsets.

    This avoids shuffling a whole key to one partition. The sorted rows are materialized first so
    that their IDs stay stable if an executor is lost.
    """
    sorted_df = materialize(
        df.repartitionByRange(*key, *order_cols)
        .sortWithinPartitions(*key, *order_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*key).orderBy("_range"))
    offsets = (
        sorted_df.groupBy(*key, "_range")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            *key,
            "_range",
            (running_count - col("_rows") - col("_first")).alias("_offset"),
        )
    )
    return (
        sorted_df.join(broadcast_if_small(offsets), [*key, "_range"])
        .withColumn(POSITION, col("_row") + col("_offset"))
        .drop("_range", "_row", "_offset")
    )


def _block_size(keyed: KeyedFrame) -> int:
    """Return the configured block size, reduced if the long series would leave cores idle."""
    spark = keyed.small.sparkSession
    max_rows = block_rows(spark)
    if keyed.large_keys is None:
        return max_rows
    rows_per_core = (
        max_rows * keyed.large_keys.block_count // spark.sparkContext.defaultParallelism
    )
    return min(max_rows, max(rows_per_core // 2, _MIN_BLOCK_ROWS))


def _block_index(block_size: int) -> Column:
    return floor(col(POSITION) / block_size)
