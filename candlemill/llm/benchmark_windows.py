"""Selection of the token windows used to detect each benchmark item.

Items often share an instruction, and a document that quotes only that contains none of them.
Windows common to many items are therefore dropped, which also avoids join fan-out from a document
to all those items. Items that differ only in their slots are first grouped by template: one item
represents the group, and its windows count as shared only where no slot varies.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from candlemill.execution import checkpoint, materialize
from candlemill.llm.frames import join_lookup, with_struct_fields
from candlemill.llm.tasks import apply_in_chunks, sanitise_text
from candlemill.llm.templates import FINGERPRINT_COLUMNS, WINDOWS_SCHEMA, Canonicaliser


def deduplicate_items(benchmark_df: DataFrame) -> DataFrame:
    """Deduplicate items by fingerprint, keeping one ``text`` and collecting all their ``ids``."""
    schema = ", ".join(f"{name} long" for name in FINGERPRINT_COLUMNS)
    fingerprint = apply_in_chunks(Canonicaliser().fingerprints, schema, sanitise_text())
    items_df = with_struct_fields(
        benchmark_df.select("item_id", "text"), fingerprint, FINGERPRINT_COLUMNS
    )
    ids = sort_array(collect_set(struct("item_id"))).alias("ids")
    return items_df.groupBy(*FINGERPRINT_COLUMNS).agg(F.min("text").alias("text"), ids)


def select_distinctive_windows(
    items_df: DataFrame, width: int, min_template_width: int, max_frequency: int
) -> DataFrame:
    """Return the windows (``item``, ``key``) found in at most ``max_frequency`` items or groups.

    An item with none keeps its rarest. ``own`` lists a window's token positions outside all shared
    windows. ``n_own`` counts those per item, and ``n_reach`` the tokens that a match can cover.
    """
    windows_df = materialize(_build_item_windows(items_df, width, min_template_width))
    slot_hash = xxhash64("item.slots.value")
    template_count = when(
        F.min(slot_hash) < F.max(slot_hash), count_distinct("template")
    )
    frequency = template_count.otherwise(count_distinct("item_hash")).alias("holders")
    shared_df = checkpoint(
        windows_df.groupBy("key").agg(frequency).where(col("holders") > max_frequency)
    )
    candidates_df = windows_df.where("stands_for_group OR NOT item.is_template")
    frequencies_df = join_lookup(candidates_df, shared_df, ["key"], "left").fillna(
        max_frequency, "holders"
    )

    by_item = Window.partitionBy("item_hash", "item.is_template")
    preceding, following = (
        by_item.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("item.first"), desc("item.first"))
    )
    first = col("item.first")
    last = col("item.last")
    is_shared = col("is_shared")

    def find_first_uncovered(condition: Column) -> Column:
        return greatest(F.max(when(condition, last)).over(preceding) + 1, first)

    conditions = {"in_shared": is_shared, "in_telling": ~is_shared, "in_any": lit(True)}
    newly_covered = {
        name: when(cond, last + 1 - find_first_uncovered(cond))
        for name, cond in conditions.items()
    }
    n_shared, n_distinctive, n_covered = (
        zeroifnull(F.sum(name).over(by_item)) for name in conditions
    )
    own_last = least(F.min(when(is_shared, first)).over(following) - 1, last)
    own_positions = when(
        col("own_first") <= col("own_last"), sequence("own_first", "own_last")
    )
    token_counts = {
        "n_own": col("item.n_tokens") - n_shared,
        "n_reach": col("item.n_tokens") - n_covered + n_distinctive,
    }
    return (
        frequencies_df.withColumn(
            "is_shared", col("holders") > F.min("holders").over(by_item)
        )
        .withColumns(
            {
                **newly_covered,
                "own_first": find_first_uncovered(is_shared),
                "own_last": own_last,
            }
        )
        .withColumns(token_counts)
        .where(~is_shared)
        .select(
            "key",
            "item_hash",
            "template",
            "item",
            own_positions.alias("own"),
            *token_counts,
        )
    )


def _build_item_windows(
    items_df: DataFrame, width: int, min_template_width: int
) -> DataFrame:
    canonicaliser = Canonicaliser()

    def extract_windows(texts: pa.Array) -> pa.Array:
        return canonicaliser.item_windows(texts, width)

    # Slots are checked against a representative with the same slot equality pattern.
    representative = min_by("item_hash", struct("ids", "item_hash")).alias("item_hash")
    groups = items_df.groupBy("template", "pattern")
    representatives_df = groups.agg(representative, lit(True).alias("stands_for_group"))
    windows = explode(
        apply_in_chunks(extract_windows, WINDOWS_SCHEMA, sanitise_text())
    ).alias("item")
    return (
        items_df.join(representatives_df, list(FINGERPRINT_COLUMNS), "left")
        .select("item_hash", "template", "stands_for_group", windows)
        .where(
            ~col("item.is_template")
            | (col("item.width") >= min(min_template_width, width))
        )
        .withColumn("key", col("item.key"))
    )
