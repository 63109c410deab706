"""Detect benchmark items in documents, even when numbers, names and units have been substituted.

Items and documents are split into token windows, both verbatim and as templates, and joined on the
window hashes. A Bloom filter of at most 32 MB discards nearly all document windows before they
become rows; the join itself is exact and puts no limit on benchmark size. The matched windows of
each occurrence are then checked for consistent slot bindings: an item in which Ann gives Bob apples
and Ann keeps some matches a text about Eve, Tom and Eve, but not one about Eve, Tom and Tom.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from candlemill.execution import checkpoint, materialize
from candlemill.llm.benchmark_windows import (
    deduplicate_items,
    select_distinctive_windows,
)
from candlemill.llm.frames import (
    DOCUMENT_KEY,
    document_key_columns,
    join_lookup,
    exclude_documents,
)
from candlemill.llm.tasks import apply_in_chunks, broadcast_model, sanitise_text
from candlemill.llm.templates import WINDOWS_SCHEMA, Canonicaliser, WindowBloomFilter
from candlemill.operators.keyed import KeyedFrame
from candlemill.settings import get_broadcast_rows

SHORT = "short"

_MAX_FILTER_WORDS = 1 << 22
_OCCURRENCE_KEY = (*DOCUMENT_KEY, "template", "occurrence")


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Texts are compared in windows of ``window`` tokens. An item has leaked if ``min_verbatim`` of
    its tokens, or a ``min_coverage`` fraction of them, match verbatim. It has also leaked if
    ``min_template`` tokens or that fraction match as a template and a ``min_consistency`` fraction
    of the slots are conflict-free. Templates need more tokens because their slots match any value.

    Text shared by more than ``max_sharing`` distinct items, such as an instruction, does not count
    toward these thresholds. Items with fewer than ``min_tokens`` tokens also occur in clean text,
    so their occurrences are reported as ``short`` and do not mark a document as contaminated.
    """

    window: int = 8
    min_tokens: int = 4
    min_verbatim: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.9
    min_template: int = 20
    max_sharing: int = 3


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in ``docs``.

    Each row has the document's ``doc_id`` and ``text_hash``, the ``item_id``, the ``kind``
    (``verbatim``, ``reparameterised`` or ``short``), the item ``coverage``, the slot
    ``consistency``, and the zero-based character offsets ``start`` and ``end`` (exclusive). When
    items share a template, only the best match is reported. Null and empty texts match nothing.
    Null ids are reported as null, and rows with the same id and text count once in either input.
    """
    items = checkpoint(deduplicate_items(benchmark))
    item_windows = materialize(
        select_distinctive_windows(
            items, rule.window, rule.min_tokens, rule.max_sharing
        )
    )

    def has_sufficient_overlap(stats_col: str, token_threshold: int) -> Column:
        def meets_threshold(count_field: str, total_field: str) -> Column:
            coverage_threshold = rule.min_coverage * col(stats_col)[total_field]
            return col(stats_col)[count_field] >= least(
                coverage_threshold, lit(token_threshold)
            )

        # With less than a full window of distinctive tokens, nearby shared tokens must match too.
        has_full_window = col(stats_col)["own"] >= rule.window
        return meets_threshold("own", "n_own") & (
            has_full_window | meets_threshold("tokens", "n_reach")
        )

    is_consistent = col("consistency") >= rule.min_consistency
    is_template_match = (
        has_sufficient_overlap("matched", rule.min_template) & is_consistent
    )
    verbatim_coverage = expr("zeroifnull(copied.tokens / copied.n_reach)")
    coverage = greatest(
        verbatim_coverage, expr("least(matched.tokens / matched.n_reach, 1)")
    )
    is_reparameterised = (
        is_template_match
        & (verbatim_coverage < 1)
        & expr("matched.tokens > copied.tokens")
    )
    is_short = col("n_tokens") < min(rule.min_tokens, rule.window)
    kind = (
        when(is_short, SHORT)
        .when(is_reparameterised, "reparameterised")
        .otherwise("verbatim")
    )
    leak = struct(
        "item_hash",
        kind.alias("kind"),
        coverage.alias("coverage"),
        "consistency",
        "start",
        "end",
    )
    best_matches = (
        _group_occurrences(_match_windows(docs, item_windows, rule), rule)
        .where(has_sufficient_overlap("copied", rule.min_verbatim) | is_template_match)
        .groupBy(*_OCCURRENCE_KEY)
        .agg(
            max_by(
                leak, struct(coverage, verbatim_coverage, "consistency", "item_hash")
            ).alias("leak")
        )
    )
    leaks = best_matches.select("*", "leak.item_hash")
    item_ids = items.select("item_hash", "ids")
    leaks_with_ids = join_lookup(leaks, item_ids, ["item_hash"]).select(
        *DOCUMENT_KEY, inline("ids"), "leak.*"
    )
    return leaks_with_ids.drop("item_hash")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked ``item_ids`` and ``leaks``.

    Short items appear only in ``leaks``. Null, empty and duplicate rows are matched as in
    ``find_leaks``, but every input row is reported. Only ``doc_id`` and ``text`` are read.
    """
    leak = struct("start", "end", "item_id", "kind", "coverage", "consistency")
    by_document = find_leaks(docs, benchmark, rule).groupBy(
        struct(*DOCUMENT_KEY).alias("document")
    )
    doc_leaks = by_document.agg(sort_array(collect_list(leak)).alias("leaks"))
    leaks = coalesce("leaks", array())
    item_ids = F.filter(leaks, lambda x: x["kind"] != SHORT)["item_id"]
    joined = docs.select(struct(*document_key_columns()).alias("document")).join(
        doc_leaks, "document", "left"
    )
    return joined.select(
        "document.doc_id",
        (size(item_ids) > 0).alias("contaminated"),
        sort_array(array_distinct(item_ids)).alias("item_ids"),
        leaks.alias("leaks"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows with any leak other than ``short``. Clean duplicates and empty rows are kept."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, rule).where(col("kind") != SHORT)
    )


def _match_windows(
    docs: DataFrame, item_windows: DataFrame, rule: LeakRule
) -> DataFrame:
    """Join the document windows that pass the Bloom filter to ``item_windows`` on their hash."""
    n_windows, widths = item_windows.agg(count("*"), collect_set("item.width")).first()
    widths = sorted({*widths, rule.window})
    canonicaliser = Canonicaliser()
    bloom_filter = broadcast_model(
        docs.sparkSession, _build_bloom_filter(item_windows, n_windows)
    )

    def extract_windows(texts: pa.Array) -> pa.Array:
        return canonicaliser.matching_windows(texts, widths, bloom_filter.value)

    doc_windows = explode(
        apply_in_chunks(extract_windows, WINDOWS_SCHEMA, sanitise_text())
    ).alias("doc")
    candidates = docs.select(*document_key_columns(), doc_windows).withColumn(
        "key", col("doc.key")
    )
    if n_windows <= get_broadcast_rows(docs.sparkSession):
        return candidates.join(broadcast(item_windows), "key")
    # One item may have leaked into a third of all documents, so handle skewed keys separately.
    by_key = item_windows.groupBy("key").agg(
        collect_list(struct(*item_windows.columns[1:])).alias("held")
    )
    joined = KeyedFrame.of(materialize(candidates), ["key"]).join(by_key).rows()
    return joined.select(*DOCUMENT_KEY, "doc", inline("held"))


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> WindowBloomFilter:
    words = np.zeros(min(4 << n_windows.bit_length(), _MAX_FILTER_WORDS), np.uint64)
    word_index = shiftrightunsigned("key", 32).bitwiseAND(len(words) - 1).alias("word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((key >>> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    word_masks = (
        item_windows.groupBy(word_index).agg(bit_or(bitmask).alias("bits")).toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy().view(np.uint64)
    return WindowBloomFilter(words)


def _group_occurrences(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Group matched windows that align an item to roughly the same offset in a document."""
    offset = col("doc.first") - col("item.first")
    by_offset = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("offset")
    offset_gap = col("offset") - lag("offset").over(by_offset)
    is_new_occurrence = offset_gap >= least(lit(rule.window), col("item.n_tokens"))
    numbered_matches = (
        matches.withColumn("offset", offset)
        .withColumn("is_new", is_new_occurrence)
        .withColumn("occurrence", count_if("is_new").over(by_offset))
    )

    def build_binding(item_slot: Column, doc_slot: Column) -> Column:
        values = item_slot["value"].alias("old"), doc_slot["value"].alias("new")
        return struct(
            item_slot["place"].alias("place"),
            item_slot["is_name"].alias("is_name"),
            *values,
        )

    def aggregate_match_stats(condition: Column) -> Column:
        sizes = (
            max_by(name, when(condition, col("item.is_template"))).alias(name)
            for name in ("n_own", "n_reach")
        )
        return struct(
            size(
                _collect_array_union(
                    when(condition, sequence("item.first", "item.last"))
                )
            ).alias("tokens"),
            size(_collect_array_union(when(condition, col("own")))).alias("own"),
            *sizes,
        )

    occurrences = numbered_matches.groupBy(*_OCCURRENCE_KEY, "item_hash").agg(
        F.max("item.n_tokens").alias("n_tokens"),
        aggregate_match_stats(lit(True)).alias("matched"),
        aggregate_match_stats(~col("item.is_template")).alias("copied"),
        _collect_array_union(zip_with("item.slots", "doc.slots", build_binding)).alias(
            "bindings"
        ),
        F.min("doc.start").alias("start"),
        F.max("doc.end").alias("end"),
    )
    return occurrences.withColumn("consistency", _binding_consistency(col("bindings")))


def _binding_consistency(bindings: Column) -> Column:
    """Return the fraction of conflict-free slots.

    Equal values must stay equal, and distinct names must stay distinct.
    """

    def count_distinct(structs: Column, *fields: str) -> Column:
        return size(array_distinct(arrays_zip(*(structs[field] for field in fields))))

    name_bindings = F.filter(bindings, lambda binding: binding["is_name"])
    n_splits = count_distinct(bindings, "old", "new") - count_distinct(bindings, "old")
    n_merges = count_distinct(name_bindings, "old", "new") - count_distinct(
        name_bindings, "new"
    )
    conflict_rate = try_divide(n_splits + n_merges, count_distinct(bindings, "place"))
    return greatest(1 - coalesce(conflict_rate, lit(0.0)), lit(0.0))


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
