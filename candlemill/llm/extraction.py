"""Extract the main text of web pages using wrappers (page templates) inferred per host.

Each task first pre-aggregates pages by host and shape, so wrapper inference never shuffles HTML.
The distinct shapes are then aligned sequentially, in up to 256 shards per host (the ``strand``
column), and a shape that doesn't fit into a wrapper starts an overflow wrapper. Only the first
wrapper of each shard is merged across shards, so a host's task receives at most 256 rows of bounded
size, regardless of skew. Shapes are merged in hash order, which makes the wrappers independent of
the input partitioning.

An aggregation then counts the distinct texts and pages per slot, and the pages per text. Finally,
each page is aligned with the wrapper that covers its shape to classify its blocks as template,
notice, menu or article.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    nvl,
    octet_length,
    posexplode,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.execution import checkpoint, materialize
from candlemill.llm.frames import (
    join_lookup,
    salted_lookup_join,
    unique_column_name,
    with_struct_fields,
)
from candlemill.llm.main_text import extract_article_text
from candlemill.llm.tasks import sanitise_text
from candlemill.llm.wrappers import (
    TEXT_BITS,
    Node,
    align_slot_keys,
    from_json,
    generalise,
    merge_nodes,
    parse_page,
    get_slot_text_hashes,
    to_json,
    with_slot_counts,
    assign_slot_keys,
)

MAX_WRAPPER_NODES = 2000

# In a slot whose text varies, a text is a notice if it appears on at least this many pages and on
# at least half of the slot's pages.
_MIN_NOTICE_PAGES = 5
_STRANDS = 256
_SHAPES_PER_PART = 4096
# A slot key's high bits identify the shard that assigned it; this many low bits hold a counter.
_KEY_BITS = 40
_MAX_PAGES_PER_CHUNK = 1000
_BROADCAST_BYTES = 32 << 20
_ROWS_PER_TASK = 5000
_LONG = pa.int64()
_LONGS = pa.list_(pa.int64())
_TEXT = pa.string()
_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    dict(
        host=_TEXT,
        strand=_LONG,
        shape=_LONG,
        wrapper=_TEXT,
        shapes=_LONGS,
        largest=_LONG,
    )
)
_OBSERVED_SHAPE_SCHEMA = pa.schema(
    [*_PARTIAL_WRAPPER_SCHEMA, ("sightings", pa.list_(_LONGS))]
)
_SHARD_WRAPPER_SCHEMA = pa.schema([*_PARTIAL_WRAPPER_SCHEMA, ("leads", pa.bool_())])
_MERGED_WRAPPER_SCHEMA = pa.schema(
    dict(host=_TEXT, wrapper=_TEXT, shapes=_LONGS, keys=_LONGS)
)


class _PartialWrapper(NamedTuple):
    """A wrapper, the shapes it covers, and the node count of the largest shape."""

    wrapper: Node
    shapes: list[int]
    largest: int


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one or more JSON ``wrapper`` rows per ``host`` from all of its pages.

    A wrapper is capped at ``MAX_WRAPPER_NODES`` or twice its largest page, whichever is greater.
    Overflow wrappers list the ``shapes`` they cover; a host's primary wrapper has null ``shapes``
    and covers all the rest.
    """
    host_pages = pages.select(
        _parse_host().alias("host"), sanitise_text("html").alias("html")
    ).dropna()
    observed_shapes = materialize(
        host_pages.mapInArrow(
            _group_pages_by_shape, from_arrow_schema(_OBSERVED_SHAPE_SCHEMA)
        )
    )
    merged = _merge_shape_wrappers(observed_shapes.drop("sightings")).withColumn(
        "site", _wrapper_name()
    )
    slots = merged.select("host", "site", explode("keys").alias("key"))
    by_site = slots.join(
        _compute_slot_counts(observed_shapes, merged), ["host", "key"]
    ).groupBy("site")
    slot_stats = struct("key", "n_texts", "n_pages", "notices")
    counts = by_site.agg(collect_list(slot_stats).alias("counts"))
    wrapper_with_counts = arrow_udf(_apply_slot_counts, "string")(
        "wrapper", "counts"
    ).alias("wrapper")
    return merged.join(counts, "site", "left").select(
        "host", wrapper_with_counts, "shapes"
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    broadcast_bytes: int = _BROADCAST_BYTES,
    pages_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Wrappers are inferred from ``pages`` unless provided, and broadcast only if they fit in
    ``broadcast_bytes``. Otherwise the pages are shuffled, with large hosts salted into groups of
    about ``pages_per_task``.

    All rows are preserved, including duplicates. Null or empty HTML, or a page without an article,
    yields an empty string. If the URL is null or has no host, only the page's own markup is used.
    """
    wrappers = materialize(infer_wrappers(pages)) if wrappers is None else wrappers
    lookup_col = unique_column_name(pages, "_site")
    content_hash = xxhash64("url", "html")

    def with_lookup(rows: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
        return _with_lookup_value(
            rows, lookup_col, key, lookup, content_hash, broadcast_bytes, pages_per_task
        )

    site = _parse_host()
    overflow = wrappers.dropna(subset="shapes")
    if not overflow.isEmpty():
        # Compute page shapes only for hosts that have multiple wrappers.
        pages = with_lookup(
            pages, _parse_host(), overflow.select("host", lit("")).distinct()
        )
        shape = arrow_udf(_compute_page_shapes, "long")(
            when(isnotnull(lookup_col), sanitise_text("html"))
        )
        pages = with_lookup(
            pages.withColumn(lookup_col, shape),
            _site(_parse_host(), lookup_col),
            _build_shape_lookup(wrappers),
        )
        site = coalesce(lookup_col, _parse_host())
    joined = with_lookup(pages, site, _build_wrapper_lookup(wrappers))
    text = arrow_udf(_extract_batch_texts, "string")(
        sanitise_text("html"), col(lookup_col)
    )
    return with_struct_fields(joined, struct(text.alias("text")), ["text"]).drop(
        lookup_col
    )


def _merge_shape_wrappers(shapes: DataFrame) -> DataFrame:
    """Merge per-shape wrappers into per-host wrappers and assign their slot ``keys``."""
    shards = _repartition_and_sort(shapes, "host", "strand")
    parts = materialize(
        shards.mapInArrow(_merge_shards, from_arrow_schema(_SHARD_WRAPPER_SCHEMA))
    )
    leading = _repartition_and_sort(parts.where("leads"), "host")
    overflow = parts.where("NOT leads")
    merged = materialize(
        leading.mapInArrow(_merge_hosts, from_arrow_schema(_MERGED_WRAPPER_SCHEMA))
    )
    if overflow.isEmpty():
        return merged
    primary_wrappers = _build_wrapper_lookup(merged.where("shapes IS NULL"))
    join_limits = (_BROADCAST_BYTES, _ROWS_PER_TASK)
    with_primary = _with_lookup_value(
        overflow,
        "first",
        col("host"),
        primary_wrappers,
        xxhash64("shape"),
        *join_limits
    )
    shards = _repartition_and_sort(with_primary, "host", "strand")
    return merged.union(
        materialize(
            shards.mapInArrow(
                _assign_overflow_keys, from_arrow_schema(_MERGED_WRAPPER_SCHEMA)
            )
        )
    )


def _compute_slot_counts(observed_shapes: DataFrame, merged: DataFrame) -> DataFrame:
    """Count distinct texts and pages, and collect ``notices``, per ``host`` and slot ``key``."""
    salt_hash = xxhash64("wrapper")
    join_limits = (_BROADCAST_BYTES, _ROWS_PER_TASK)
    with_site = _with_lookup_value(
        observed_shapes,
        "site",
        _site("host", "shape"),
        _build_shape_lookup(merged),
        salt_hash,
        *join_limits
    )
    with_wrapper = _with_lookup_value(
        with_site,
        "home",
        coalesce("site", "host"),
        _build_wrapper_lookup(merged),
        salt_hash,
        *join_limits
    )
    with_keys = with_wrapper.withColumn(
        "key", arrow_udf(_get_slot_keys, "array<long>")("wrapper", "home")
    )
    slots = with_keys.select("host", inline(arrays_zip("key", "sightings"))).dropna(
        subset="key"
    )
    slot_cols = ["host", "key"]
    occurrence = col("sighting")
    occurrences = slots.select(
        *slot_cols, explode("sightings").alias("sighting")
    ).distinct()
    text_and_page = array(occurrence % 2**TEXT_BITS, shiftright(occurrence, TEXT_BITS))
    hashes = occurrences.select(
        *slot_cols, posexplode(text_and_page).alias("kind", "hash")
    )
    hash_counts = materialize(hashes.groupBy(*hashes.columns).count())
    is_text = col("kind") == 0
    count_exprs = count_if(is_text).alias("n_texts"), count_if(~is_text).alias(
        "n_pages"
    )
    totals = checkpoint(hash_counts.groupBy(*slot_cols).agg(*count_exprs))
    repeated_texts = hash_counts.where(is_text & (col("count") >= _MIN_NOTICE_PAGES))
    frequent_texts = join_lookup(repeated_texts, totals, slot_cols).where(
        "2 * count >= n_pages"
    )
    notices = frequent_texts.groupBy(*slot_cols).agg(
        sort_array(collect_list("hash")).alias("notices")
    )
    return totals.join(notices, slot_cols, "left").withColumn(
        "notices", nvl("notices", array())
    )


def _with_lookup_value(
    rows: DataFrame,
    output_col: str,
    key: Column,
    lookup: DataFrame,
    salt_hash: Column,
    broadcast_bytes: int,
    rows_per_task: int,
) -> DataFrame:
    """Set ``output_col`` to the value for ``key`` in ``lookup``, a string key-value table."""
    lookup = lookup.toDF("key", "value")
    entry_col = unique_column_name(rows, "_entry")
    lookup_bytes = (
        lookup.agg(F.sum(octet_length("key") + octet_length("value"))).first()[0] or 0
    )
    lookup = lookup.select(struct("key", "value").alias(entry_col))
    lookup_key = col(entry_col)["key"]
    if lookup_bytes <= broadcast_bytes:
        joined = rows.join(broadcast(lookup), key == lookup_key, "left")
    else:
        joined = salted_lookup_join(
            rows, key, salt_hash, lookup, lookup_key, rows_per_task
        )
    return joined.withColumn(output_col, col(entry_col)["value"]).drop(entry_col)


def _site(host: Column | str, shape: Column | str) -> Column:
    """Build the lookup key ``host/shape``, or just ``host`` if the shape is null."""
    return concat_ws("/", host, shape)


def _wrapper_name() -> Column:
    """Build a wrapper's name: the host for a primary wrapper, otherwise host and first shape."""
    return _site("host", get("shapes", 0))


def _build_wrapper_lookup(wrappers: DataFrame) -> DataFrame:
    return wrappers.select(_wrapper_name(), "wrapper")


def _build_shape_lookup(wrappers: DataFrame) -> DataFrame:
    """Map each ``host/shape`` key covered by an overflow wrapper to that wrapper's name."""
    exploded = wrappers.select(
        "host", _wrapper_name().alias("site"), explode("shapes").alias("shape")
    )
    return exploded.select(_site("host", "shape"), "site")


def _parse_host() -> Column:
    host = regexp_extract(
        sanitise_text("url"), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return nullif(lower(host), lit(""))


def _group_pages_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_PAGES_PER_CHUNK):
            pages_by_shape = defaultdict(list)
            for page in batch.slice(start, _MAX_PAGES_PER_CHUNK).to_pylist():
                wrapper, blocks = parse_page(page["html"])
                pages_by_shape[page["host"], wrapper.shape].append(
                    (wrapper, get_slot_text_hashes(wrapper, blocks))
                )
            rows = [
                _build_shape_row(host, *zip(*parsed, strict=True))
                for (host, _), parsed in pages_by_shape.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _OBSERVED_SHAPE_SCHEMA)


def _build_shape_row(
    host: str, nodes: Sequence[Node], hashes: Sequence[list[set[int]]]
) -> dict:
    """Merge pages of one shape into a partial wrapper row with the hashes observed per slot."""
    part = _PartialWrapper(merge_nodes(nodes), [nodes[0].shape], nodes[0].size())
    hashes_by_slot = [
        list(set().union(*slot_hashes)) for slot_hashes in zip(*hashes, strict=True)
    ]
    return _build_partial_row(host, part) | {"sightings": hashes_by_slot}


def _build_partial_row(host: str, part: _PartialWrapper) -> dict:
    shape = part.shapes[0]
    key_fields = {"host": host, "strand": shape % _STRANDS, "shape": shape}
    return key_fields | part._asdict() | {"wrapper": to_json(part.wrapper)}


def _repartition_and_sort(partial: DataFrame, *group_cols: str) -> DataFrame:
    return partial.repartition(*group_cols).sortWithinPartitions(*group_cols, "shape")


def _groups(batches: Iterator[pa.RecordBatch], *group_cols: str) -> Iterator[tuple]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*group_cols)
    )


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (host, _), rows in _groups(batches, "host", "strand"):
        for index, part in enumerate(_pack_partial_wrappers(rows, _SHAPES_PER_PART)):
            row = _build_partial_row(host, part) | {"leads": index == 0}
            yield pa.RecordBatch.from_pylist([row], _SHARD_WRAPPER_SCHEMA)


def _merge_hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for host, rows in _groups(batches, "host"):
        yield from _assign_slot_keys(
            host,
            _pack_partial_wrappers(rows, _STRANDS * _SHAPES_PER_PART),
            [],
            count(1),
        )


def _assign_overflow_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (host, shard, primary_json), rows in _groups(
        batches, "host", "strand", "first"
    ):
        parts = (
            _PartialWrapper(from_json(row["wrapper"]), row["shapes"], row["largest"])
            for row in rows
        )
        yield from _assign_slot_keys(
            host, parts, [from_json(primary_json)], count((shard + 1) << _KEY_BITS)
        )


def _assign_slot_keys(
    host: str,
    parts: Iterable[_PartialWrapper],
    reference_wrappers: list[Node],
    unused_keys: Iterator[int],
) -> Iterator[pa.RecordBatch]:
    """Assign slot keys; a slot also in the primary or previous wrapper shares its key and counts."""
    for part in parts:
        wrapper = assign_slot_keys(part.wrapper, reference_wrappers, unused_keys)
        keys = list({slot.key for slot in wrapper.slots()})
        shapes = part.shapes if reference_wrappers else None
        row = {
            "host": host,
            "wrapper": to_json(wrapper),
            "shapes": shapes,
            "keys": keys,
        }
        yield pa.RecordBatch.from_pylist([row], _MERGED_WRAPPER_SCHEMA)
        reference_wrappers = [*reference_wrappers[:1], wrapper]


def _pack_partial_wrappers(
    rows: Iterable[dict], max_shapes: int
) -> Iterator[_PartialWrapper]:
    """Merge partial wrappers in order, starting a new one at the shape or node limit."""
    part = None
    for _, shape_rows in groupby(rows, itemgetter("shape")):
        first = next(shape_rows)
        others = (from_json(row["wrapper"]) for row in shape_rows)
        wrapper = reduce(generalise, others, from_json(first["wrapper"]))
        if part:
            merged = generalise(part.wrapper, wrapper)
            largest = max(part.largest, first["largest"])
            within_shape_limit = len(part.shapes) + len(first["shapes"]) <= max_shapes
            if within_shape_limit and merged.size() <= max(
                MAX_WRAPPER_NODES, 2 * largest
            ):
                part.shapes.extend(first["shapes"])
                part = _PartialWrapper(merged, part.shapes, largest)
                continue
            yield part
        part = _PartialWrapper(wrapper, first["shapes"], first["largest"])
    yield part


def _get_slot_keys(partial: pa.Array, wrappers: pa.Array) -> pa.Array:
    parse_cached = lru_cache(256)(from_json)
    rows = zip(partial, wrappers, strict=True)
    keys = [
        align_slot_keys(from_json(part.as_py()), parse_cached(wrapper.as_py()))
        for part, wrapper in rows
    ]
    return pa.array(keys, _LONGS)


def _apply_slot_counts(wrappers: pa.Array, counts: pa.Array) -> pa.Array:
    rows = zip(wrappers, counts, strict=True)
    nodes = (
        with_slot_counts(from_json(wrapper.as_py()), slot_counts.as_py() or ())
        for wrapper, slot_counts in rows
    )
    return pa.array(list(map(to_json, nodes)), pa.string())


def _compute_page_shapes(pages: pa.Array) -> pa.Array:
    shapes = [
        parse_page(page.as_py())[0].shape if page.is_valid else None for page in pages
    ]
    return pa.array(shapes, pa.int64())


def _extract_batch_texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    parse_cached = lru_cache(256)(lambda wrapper: wrapper and from_json(wrapper))
    rows = zip(pages, wrappers, strict=True)
    texts = [
        extract_article_text(page.as_py(), parse_cached(wrapper.as_py()))
        for page, wrapper in rows
    ]
    return pa.array(texts, pa.string())
