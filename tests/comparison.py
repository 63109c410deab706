"""Helpers for comparing Spark results with reference SQL results and with each other."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.plans.sql import build_query
from candlemill.schemas import INPUT_SCHEMAS

RELATIVE_TOLERANCE = 1e-9

# Allow for floating-point cancellation: the error scales with the operands, not their difference.
ABSOLUTE_TOLERANCES = {
    "obv": 1e-5,
    "macd": 1e-9,
    "macd_histogram": 1e-9,
    "mean_value": 1e-9,
}
MONETARY_COLUMNS = ("invested", "open_profit", "realized_profit", "equity", "drawdown")
ABSOLUTE_TOLERANCES |= dict.fromkeys(MONETARY_COLUMNS, 1e-7)
DEFAULT_ABSOLUTE_TOLERANCE = 1e-11


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


@cache
def defined(name: str, folder: str) -> pa.Table:
    """Run the named reference SQL query against the tables in ``folder``."""
    with connect_duckdb(folder) as conn:
        return conn.sql(build_query(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if not pa.types.is_floating(left.type):
            np.testing.assert_array_equal(left.to_numpy(), right.to_numpy(), name)
            continue
        np.testing.assert_array_equal(
            left.is_null(), right.is_null(), f"nulls of {name}"
        )
        atol = ABSOLUTE_TOLERANCES.get(name, DEFAULT_ABSOLUTE_TOLERANCE)
        np.testing.assert_allclose(left, right, RELATIVE_TOLERANCE, atol, err_msg=name)


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    types = {
        f.name: utc_type if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    sortable_columns = (name for name in types if not pa.types.is_list(types[name]))
    sort_keys = sorted(
        sortable_columns, key=lambda name: pa.types.is_floating(types[name])
    )
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_keys]
    )
