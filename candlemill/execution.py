"""Execution helpers: lineage truncation, size-checked broadcasts and concurrent actions."""

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.settings import LOCAL_DIR, get_broadcast_rows, get_setting

_MAX_CONCURRENT_ACTIONS = 8
_TASKS_PER_CORE = 3
_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may do without, if ``spark.candlemill.localDir`` names a folder instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir and sc.master.partition("[")[0] == "local":
        shared_dir = get_setting(spark, LOCAL_DIR)
    if not shared_dir:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    scratch_dir = (
        _SCRATCH_FOLDER.get() or f"{get_shared_folder(spark).rstrip('/')}/candlemill"
    )
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary directory that is deleted on exit."""
    scratch_dir = new_scratch_path(spark)
    token = _SCRATCH_FOLDER.set(scratch_dir)
    try:
        yield
    finally:
        _SCRATCH_FOLDER.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``; PySpark has no filesystem API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that skips dictionary encoding for doubles, where it's a net cost."""
    double_cols = (name for name, dtype in rows.dtypes if dtype == "double")
    options = {f"parquet.enable.dictionary#{name}": False for name in double_cols}
    return rows.write.format("parquet").options(**options)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage, so that later reads can prune columns."""
    path = new_scratch_path(rows.sparkSession)
    parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint; best when later reads use all columns."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint ``lookup_df``; hint a broadcast join if within the row limit, else sort-merge."""
    return broadcast_stored_if_small(checkpoint(lookup_df))


def broadcast_stored_if_small(lookup_df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a ``lookup_df`` that is already materialized."""
    if lookup_df.count() <= get_broadcast_rows(lookup_df.sparkSession):
        return broadcast(lookup_df)
    return lookup_df.hint("merge")


def repartition_across_cluster(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` to distribute expensive groups across the cluster.

    The partition count is explicit because AQE coalesces by compressed size and would
    merge the splits of a skewed key back into one task.
    """
    return rows.repartition(get_cluster_parallelism(rows.sparkSession), *columns)


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps all cores busy and is at least the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it starts no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that must be evaluated only once per row, such as parsed text.

    Catalyst inlines a projected expression into every filter that references it. Generator
    output is never inlined.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return tuple(future.result() for future in futures)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
