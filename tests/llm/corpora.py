"""Helpers for building small test corpora. All words, documents and labels are synthetic."""

import random
from itertools import product

from candlemill.execution import create_local_dataframe

DOCS_SCHEMA = "doc_id long, text string"
VOCABULARY = [
    "".join(parts) for parts in product("bdfgklnprstv", "aeiou", "lmnrs", "aio")
]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "lines",
        "spans",
        "first",
        "key",
        "item",
        "doc",
        "size",
        "digest",
        "bucket",
    ),
    *(
        "label",
        "draw",
        "count",
        "part",
        "host",
        "wrapper",
        "class_id",
        "_result",
        "_repeats",
    ),
    *("_listed", "_site", "kept", "odd.name"),
)


def words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def make_documents(spark, rows):
    """Build a DataFrame from (doc_id, text) tuples; bare texts use their index as doc_id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, rows, DOCS_SCHEMA)


def with_conflicting_columns(df, *extra_cols: str):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_by_key(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
