"""Skew-aware operations on DataFrames grouped by a key.

Most markets are small, and the cheapest way to process them is a single shuffle by symbol. However,
one market may hold a third of all rows and must never be sent to a single task. :class:`KeyedFrame`
counts the rows per key once, then uses separate query plans for small and large (skewed) keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.execution import (
    checkpoint,
    run_concurrently,
    materialize,
    repartition_across_cluster,
)
from candlemill.settings import block_rows, get_broadcast_rows

_SALT = "_salt"
_BLOCKS = "_blocks"


@dataclass(frozen=True)
class LargeKeys:
    """Skewed keys (those with more than one block of rows) and their block counts.

    ``largest`` holds the top keys, up to the broadcast limit. If that limit is exceeded, ``every``
    holds all large keys. ``block_count`` is the total number of blocks across the largest keys.
    """

    key: tuple[str, ...]
    largest: DataFrame
    block_count: int
    every: DataFrame | None = None

    @classmethod
    def find(
        cls, rows: DataFrame, key: Sequence[str], size: Column
    ) -> LargeKeys | None:
        """Find the large keys in ``rows`` by the ``size`` aggregate; return None if none exist."""
        spark = rows.sparkSession
        limit = get_broadcast_rows(spark)
        block_counts = rows.groupBy(*key).agg(
            ceil(size / block_rows(spark)).alias(_BLOCKS)
        )
        large_keys = block_counts.where(col(_BLOCKS) > 1)
        top_keys = large_keys.orderBy(desc(_BLOCKS)).limit(limit + 1).toArrow()
        if not top_keys.num_rows:
            return None
        broadcast_keys = broadcast(
            spark.createDataFrame(top_keys[:limit], large_keys.schema)
        )
        all_large_keys = checkpoint(large_keys) if top_keys.num_rows > limit else None
        return cls(
            tuple(key),
            broadcast_keys,
            sum(top_keys[_BLOCKS].to_pylist()),
            all_large_keys,
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a large key."""
        rest = rows.join(self.largest, list(self.key), "left_anti")
        return (
            rest
            if self.every is None
            else self._by_shuffle(rest, self.every, "left_anti")
        )

    def inside(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Return the rows that belong to a large key; an ``inner`` join adds the block count."""
        return self._join(rows, self.largest, self.every, how)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join large-key rows to a lookup table with one row per key.

        Lookup rows for the largest keys are broadcast. Each remaining key holds less than
        1 / ``broadcastRows`` of all rows, so a shuffle join on those keys is balanced.
        """
        large_lookup = checkpoint(self.inside(lookup))
        top_lookup = broadcast(
            large_lookup.join(self.largest, list(self.key), "left_semi")
        )
        return self._join(rows, top_lookup, large_lookup, how)

    def _join(
        self, rows: DataFrame, top_lookup: DataFrame, lookup: DataFrame, how: str
    ) -> DataFrame:
        key = list(self.key)
        if self.every is None:
            return rows.join(top_lookup, key, how)
        broadcast_joined = rows.join(self.largest, key, "left_semi").join(
            top_lookup, key, how
        )
        rest = rows.join(self.largest, key, "left_anti")
        return broadcast_joined.unionByName(self._by_shuffle(rest, lookup, how))

    def _by_shuffle(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return rows.join(lookup.hint("merge"), list(self.key), how)


@dataclass(frozen=True)
class KeyedFrame:
    """A DataFrame split into ``small`` keys, which fit in one block each, and ``large`` keys.

    If no key is large, ``large`` and ``large_keys`` are None and query plans omit that branch.
    """

    key: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None = None
    large_keys: LargeKeys | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str] = ("symbol",),
        weight: Column | None = None,
    ) -> KeyedFrame:
        """Split ``rows`` by key size. This runs a count, so ``rows`` should be cheap to reread.

        ``weight`` is the number of rows each input row expands to, if it will be exploded later.
        """
        size = F.count("*") if weight is None else F.sum(weight)
        return cls(tuple(key), rows, large_keys=LargeKeys.find(rows, key, size)).like(
            rows
        )

    @classmethod
    def bounded(cls, rows: DataFrame, key: Sequence[str] = ("symbol",)) -> KeyedFrame:
        """Wrap rows whose keys are all known to be small, skipping the count."""
        return cls(tuple(key), rows)

    def like(self, rows: DataFrame) -> KeyedFrame:
        """Apply the same split to other rows without recounting; their keys must be no larger."""
        if self.large_keys is None:
            return replace(self, small=rows)
        large_keys = self.large_keys
        return replace(
            self, small=large_keys.outside(rows), large=large_keys.inside(rows)
        )

    def rows(self) -> DataFrame:
        """Return the union of the small and large parts."""
        return self.small if self.large is None else self.small.unionByName(self.large)

    def transform(
        self,
        small_func: Callable[[DataFrame], DataFrame],
        large_func: Callable[[DataFrame], DataFrame] | None = None,
    ) -> KeyedFrame:
        """Apply a function to each part; ``large_func`` defaults to ``small_func``."""
        large = None if self.large is None else (large_func or small_func)(self.large)
        return replace(self, small=small_func(self.small), large=large)

    def where(self, condition: Column) -> KeyedFrame:
        """Filter both parts."""
        return self.transform(lambda rows: rows.where(condition))

    def materialized(self) -> KeyedFrame:
        """Materialize both parts to the shared directory concurrently."""
        if self.large is None:
            return self.transform(materialize)
        writes = (partial(materialize, part) for part in (self.small, self.large))
        small, large = run_concurrently(self.small.sparkSession, *writes)
        return replace(self, small=small, large=large)

    def union(self, other: KeyedFrame) -> KeyedFrame:
        """Return the union with another frame that is split by the same keys."""
        return self.transform(
            lambda rows: rows.unionByName(other.small),
            lambda rows: rows.unionByName(other.large),
        )

    def latest(
        self, dedup_columns: Sequence[str], version: Column | str | None = None
    ) -> KeyedFrame:
        """Deduplicate by key and ``dedup_columns``, keeping the row with the highest ``version``.

        Without a version, duplicates must be identical. Small keys reuse the shuffle and sort
        already needed to order them; large keys are aggregated map-side before the shuffle.
        """
        dedup_key = struct(*dedup_columns)

        def deduplicate_by_window(rows: DataFrame) -> DataFrame:
            order = [*dedup_columns] if version is None else [*dedup_columns, version]
            next_key = lead(dedup_key).over(
                Window.partitionBy(*self.key).orderBy(*order)
            )
            flagged = rows.withColumn("_replaced", next_key.eqNullSafe(dedup_key))
            return flagged.where(~col("_replaced")).drop("_replaced")

        def deduplicate_by_aggregation(rows: DataFrame) -> DataFrame:
            if version is None:
                return rows.dropDuplicates([*self.key, *dedup_columns])
            return get_latest_per_key(rows, [*self.key, *dedup_columns], version)

        return self.transform(deduplicate_by_window, deduplicate_by_aggregation)

    def join(self, lookup: DataFrame, how: str = "inner") -> KeyedFrame:
        """Join a lookup table with one row per key, without sending a hot key to a single task."""
        return self.transform(
            lambda rows: rows.join(lookup, list(self.key), how),
            lambda rows: self.large_keys.join(rows, lookup, how),
        )

    def with_totals(self, aggregates: Mapping[str, Column]) -> KeyedFrame:
        """Add the named per-key aggregates to every row."""
        window = Window.partitionBy(*self.key)

        def add_by_window(rows: DataFrame) -> DataFrame:
            return rows.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )

        def add_by_join(rows: DataFrame) -> DataFrame:
            return self.large_keys.join(
                rows, rows.groupBy(*self.key).agg(*alias_columns(aggregates))
            )

        return self.transform(add_by_window, add_by_join)

    def cogroup(
        self,
        context: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``func`` to each key's rows and the matching ``context`` rows.

        Large keys are salted into groups of about one block, with the context replicated to each
        group, so ``func`` must process rows independently.
        """
        key = list(self.key)

        def cogroup_unsalted(rows: DataFrame) -> DataFrame:
            matching_context = context.join(
                rows.select(*key).distinct(), key, "left_semi"
            )
            return apply_per_cogroup(rows, matching_context, key, func, schema)

        def cogroup_salted(rows: DataFrame) -> DataFrame:
            def add_salt(df: DataFrame, salt: Column) -> DataFrame:
                salted = self.large_keys.inside(df, "inner").withColumn(_SALT, salt)
                return repartition_across_cluster(salted.drop(_BLOCKS), [*key, _SALT])

            row_salt = pmod(xxhash64(*rows.columns), col(_BLOCKS))
            all_salts = explode(sequence(lit(0).cast("long"), col(_BLOCKS) - 1))
            salted_inputs = add_salt(rows, row_salt), add_salt(context, all_salts)
            return apply_per_cogroup(*salted_inputs, [*key, _SALT], func, schema)

        return self.transform(cogroup_unsalted, cogroup_salted).rows()


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` per ``key``; tied rows must be identical.

    This uses map-side partial aggregation, so a key may have any number of duplicates.
    """
    value_columns = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(
        *(max_by(name, version).alias(name) for name in value_columns)
    )


def get_top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], count: int, place: str
) -> DataFrame:
    """Return the top ``count`` rows per ``key`` by ``order``, ranked from 1 in column ``place``.

    Spark applies the limit within each input partition before the shuffle (for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large key is never shuffled in full.
    """
    ranked = rows.withColumn(
        place, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.where(col(place) <= count)


def apply_per_group(
    rows: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each key's rows, which must fit in a single task.

    The result is cast because Spark passes timestamps in the session time zone but expects UTC.
    """
    arrow_schema = to_arrow_schema(schema)
    return rows.groupBy(*key).applyInArrow(
        lambda table: func(table).cast(arrow_schema), schema
    )


def apply_per_cogroup(
    rows: DataFrame,
    other_rows: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each key's rows from two DataFrames; see :func:`apply_per_group`."""
    arrow_schema = to_arrow_schema(schema)
    groups = rows.groupBy(*key).cogroup(other_rows.groupBy(*key))
    return groups.applyInArrow(
        lambda left, right: func(left, right).cast(arrow_schema), schema
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert a name-to-expression mapping into aliased columns for ``select`` or ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]
