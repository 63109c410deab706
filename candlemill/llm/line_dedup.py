"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only.

Every window of consecutive lines is hashed. An aggregation finds the first place of each, so a
window that half the corpus shares shrinks to one row per task before the shuffle. Each document is
then told which of its windows came first, and knows all its others to be repeats. Nothing is ever
joined on a window's hash, so no task receives the occurrences of a common one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from candlemill.execution import with_columns_evaluated_once
from candlemill.llm.frames import (
    DOCUMENT_KEY,
    document_key_columns,
    keep_documents,
    unique_column_name,
    join_document_results,
)

_PADDING = " \t\r"

# The same result for three-line windows in plain DuckDB SQL, over documents with unique ids.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place, lead(place, 2) OVER later AS last_place,
           [bare, lead(bare, 1) OVER later, lead(bare, 2) OVER later] AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT * FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS goes
    FROM repeats
), cleaned AS (
    SELECT doc_id, count(goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0)::BIGINT AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Cut every later occurrence of ``window`` lines out of ``text``; add ``n_removed_lines``.

    Lines end at line feeds, and are compared without the blanks, tabs and carriage returns around
    them. Blank lines don't count toward a window, and go if they lie inside a removed one. The
    first occurrence is that with the smallest ``doc_id``, null first, and then the earliest line.
    A line goes if any later occurrence covers it, so one line said many times over stays once.

    Every row stays: a null text stays null, a text of fewer lines is unchanged, and a full copy
    becomes empty. Rows with the same id and text are one document and get the same result.
    Different texts under one id are ordered by their hash.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    steps = [
        unique_column_name(docs, name)
        for name in ("_firsts", "_places", "_spans", "_goes")
    ]
    firsts, places, spans, goes = steps
    docs = join_document_results(
        docs, _find_first_occurrences(_windows(docs, window)), firsts
    )
    docs = with_columns_evaluated_once(
        docs, {places: _map_nonblank_lines(lambda _, place: place)}
    )
    repeats = _repeated_spans(col(places), col(firsts)["starts"], window)
    docs = with_columns_evaluated_once(docs, {spans: repeats})
    docs = with_columns_evaluated_once(docs, {goes: _coverage_mask(col(spans))})
    cleaned = array_join(zip_with(split("text", "\n"), goes, _null_if_covered), "\n")
    results = {
        "text": when(F.size(goes) > 0, cleaned).otherwise(col("text")),
        "n_removed_lines": F.size(array_remove(goes, False)).cast("long"),
    }
    return docs.withColumns(results).drop(*steps)


def get_texts_before_dedup(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the ``originals`` of which ``docs`` have only some lines left."""

    def line_hashes(rows: DataFrame, name: str) -> DataFrame:
        hashes = transform(split("text", "\n"), lambda line: F.hash(line))
        return rows.select(*document_key_columns(), hashes.alias(name)).distinct()

    left = line_hashes(docs, "left").drop("text_hash")
    is_cut = (F.size("left") < F.size("all")) & (
        F.size(array_except("left", "all")) == 0
    )
    cut = line_hashes(originals, "all").join(left, "doc_id").where(is_cut)
    return keep_documents(originals.select("doc_id", "text"), cut)


def _map_nonblank_lines(describe: Callable[[Column, Column], Column]) -> Column:
    """A value for each line that isn't blank, made from its bare text and its number."""

    def unless_blank(bare: Column, place: Column) -> Column:
        return when(bare != "", describe(bare, place))

    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(_PADDING)))
    return array_compact(transform(lines, unless_blank))


def _window_starts(lines: Column, size: int) -> Column:
    """The indexes in ``lines`` at which a window starts."""
    count = F.size(lines)
    return when(count >= size, sequence(lit(0), count - size)).otherwise(array())


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """A 128-bit hash of every window, with its ``start`` among the lines that aren't blank."""

    def hashed(bare: Column, _: Column) -> Column:
        return struct(xxhash64(bare).alias("high"), xxhash64(lit(1), bare).alias("low"))

    def window_at(start: Column) -> Column:
        members = [col("lines")[start + step] for step in range(size)]
        return struct(
            xxhash64(*(line["high"] for line in members)).alias("high"),
            xxhash64(*(line["low"] for line in members)).alias("low"),
            start.alias("start"),
        )

    rows = with_columns_evaluated_once(
        docs.select(*document_key_columns(), "text"),
        {"lines": _map_nonblank_lines(hashed)},
    )
    return rows.select(
        *DOCUMENT_KEY, inline(transform(_window_starts(col("lines"), size), window_at))
    )


def _find_first_occurrences(windows: DataFrame) -> DataFrame:
    """For each document that has any, the ``starts`` of its windows that hadn't occurred before."""
    origins = windows.groupBy("high", "low").agg(
        F.min(struct(*DOCUMENT_KEY, "start")).alias("at")
    )
    return (
        origins.select("at.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("start").alias("starts"))
    )


def _repeated_spans(places: Column, first_starts: Column, size: int) -> Column:
    """The numbers of the first and last line of each of a document's other windows, in order."""

    def span(start: Column) -> Column:
        return struct(
            places[start].alias("first"), places[start + size - 1].alias("last")
        )

    repeats = array_except(
        _window_starts(places, size), coalesce(first_starts, array())
    )
    return transform(sort_array(repeats), span)


def _coverage_mask(spans: Column) -> Column:
    """Merge overlapping spans into one flag per line, up to the last covered one."""

    def flags(span: Column, index: Column) -> Column:
        reached = coalesce(get(spans, index - 1)["last"] + 1, lit(0))
        start = greatest(span["first"], reached)
        return concat(
            array_repeat(lit(False), start - reached),
            array_repeat(lit(True), span["last"] + 1 - start),
        )

    return flatten(transform(spans, flags))


def _null_if_covered(line: Column, covered: Column) -> Column:
    return when(~covered.eqNullSafe(True), line)
