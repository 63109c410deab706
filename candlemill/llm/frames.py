"""DataFrame helpers for adding results while preserving the caller's other columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from candlemill.execution import (
    broadcast_if_small,
    checkpoint,
    with_columns_evaluated_once,
)
from candlemill.operators.keyed import KeyedFrame
from candlemill.settings import get_broadcast_rows

# The key includes a text hash to distinguish documents with null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SAMPLE_HASH_RANGE = 1 << 53


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, derived from ``doc_id`` and ``text``."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, fields: Sequence[str]
) -> DataFrame:
    """Evaluate an expensive struct expression once per row and add ``fields`` as columns."""
    struct_col = unique_column_name(df, "_result")
    df = with_columns_evaluated_once(df, {struct_col: struct_expr})
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``results`` on the document key as the struct ``output_col``, null if unmatched."""
    return docs.join(
        results.select(struct("*").alias(output_col)),
        _document_join_condition(output_col),
        "left",
    )


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop the documents in ``doc_keys``, broadcasting a small key set to avoid shuffling text."""
    return _filter_by_document_key(docs, doc_keys, "left_anti")


def keep_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep the documents in ``doc_keys``, broadcasting a small key set to avoid shuffling text."""
    return _filter_by_document_key(docs, doc_keys, "left_semi")


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup with unique keys: broadcast if small, else isolate hot keys."""
    if lookup.count() <= get_broadcast_rows(df.sparkSession):
        return df.join(broadcast(lookup), list(join_keys), how)
    return KeyedFrame.of(df, join_keys).join(lookup.hint("merge"), how).rows()


def salted_lookup_join(
    df: DataFrame,
    key: Column,
    salt_hash: Column,
    lookup: DataFrame,
    lookup_key: Column,
    group_size: int,
) -> DataFrame:
    """Left-join ``lookup`` with salting, limiting each shuffle group to about ``group_size`` rows.

    Hot keys, including null, are salted by ``salt_hash``, and their lookup rows are replicated for
    each salt value. Only the group counts are broadcast, for at most ``broadcastRows`` keys; any
    remaining key accounts for less than ``1 / broadcastRows`` of the rows.
    """
    hash_col, groups_col, salt_col = (
        unique_column_name(df, name) for name in ("_hashed", "_groups", "_salt")
    )
    group_counts = df.groupBy(xxhash64(key).alias(hash_col)).agg(
        ceil(count("*") / group_size)
    )
    hot_keys = (
        group_counts.toDF(hash_col, groups_col)
        .where(col(groups_col) > 1)
        .orderBy(desc(groups_col))
    )
    hot_keys = broadcast(
        checkpoint(hot_keys.limit(get_broadcast_rows(df.sparkSession)))
    )
    n_groups = coalesce(groups_col, lit(1))

    def with_salt(table: DataFrame, join_key: Column, salt_expr: Column) -> DataFrame:
        joined = table.withColumn(hash_col, xxhash64(join_key)).join(
            hot_keys, hash_col, "left"
        )
        return joined.withColumn(salt_col, salt_expr).drop(hash_col, groups_col)

    left = with_salt(df, key, pmod(salt_hash, n_groups))
    right = with_salt(lookup, lookup_key, explode(sequence(lit(0), n_groups - 1))).hint(
        "merge"
    )
    return left.join(
        right, (key == lookup_key) & (left[salt_col] == right[salt_col]), "left"
    ).drop(salt_col)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows deterministically, using a hash of ``key``."""
    scaled_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    # Pre-filter so that each partition doesn't send ``limit`` rows to the final top-k merge.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(scaled_hash < fraction).orderBy(scaled_hash, key).limit(limit)


def _filter_by_document_key(
    docs: DataFrame, doc_keys: DataFrame, how: str
) -> DataFrame:
    struct_col = unique_column_name(docs, "_listed")
    distinct_keys = (
        doc_keys.select(*DOCUMENT_KEY).distinct().select(struct("*").alias(struct_col))
    )
    return docs.join(
        broadcast_if_small(distinct_keys), _document_join_condition(struct_col), how
    )


def _document_join_condition(struct_col: str) -> Column:
    doc_id = col(struct_col)["doc_id"]
    text_hash = col(struct_col)["text_hash"]
    return col("doc_id").eqNullSafe(doc_id) & (xxhash64("text") == text_hash)
