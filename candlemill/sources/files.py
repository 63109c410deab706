"""File listing, reading and path parsing for any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    struct,
    try_url_decode,
)

from candlemill.execution import (
    broadcast_if_small,
    get_cluster_parallelism,
    resolve_hadoop_path,
)

# monotonically_increasing_id stores the row number within a partition in the low bits.
_ROW_BITS = 33
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = Lock()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` exists on its file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's entry names using one list call, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Join the paths in the JVM to avoid one Py4J call per entry.
    joined_paths = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString(
        "\n"
    )
    return [path.rpartition("/")[2] for path in joined_paths.splitlines()]


def market_folder(symbol: str) -> str:
    """Return the partition folder name for a symbol, such as ``symbol=ABC%2FUSD``."""
    return f"symbol={quote(symbol, safe='')}"


def symbol_from_path() -> Column:
    """Extract the symbol from a row's source file path; null outside a :func:`market_folder`."""
    encoded = get(
        regexp_extract_all("_metadata.file_path", lit("/symbol=([^/]*)/[^/]+$")), 0
    )
    # Spark reports the path as a URI, so the folder name is URL-encoded twice.
    return _url_decode(_url_decode(encoded))


def number_from_filename() -> Column:
    """Parse the digits in a row's source file name, e.g. 20250314 from ``2025-03-14.csv``."""
    return regexp_replace("_metadata.file_name", r"\D", "").try_cast("long")


def read_csv_files(
    spark: SparkSession, folder: str, file_format: str, **options
) -> DataFrame:
    """Recursively read all ``.csv`` files under ``folder`` using ``file_format``."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    with few_listing_tasks(spark):
        return reader.load(folder, file_format, **options)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap file listing tasks at the cluster's parallelism for scans created in this context.

    By default Spark launches one listing task per folder. The limit can only be set on the session,
    so it is lowered temporarily and restored on exit.
    """
    with _LISTING_LOCK:
        original = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, min(int(original), get_cluster_parallelism(spark))
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original)


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce a scan so that each task reads many small files, without a shuffle.

    Spark assigns each file an open cost of several megabytes, which inflates the number of tasks
    and therefore of output files.
    """
    return scan.coalesce(get_cluster_parallelism(scan.sparkSession))


def add_file_order_id(scan: DataFrame, id_column: str) -> DataFrame:
    """Add an ID that increases by file path, then by row position within the file.

    Spark orders input splits by size. Only the list of splits is sorted here, not the rows.
    """
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("_split")
    split_index = row_number().over(Window.orderBy("_split")).cast("long") - 1
    splits = (
        scan.select(split)
        .distinct()
        .withColumn("_first", shiftleft(split_index, _ROW_BITS))
    )
    rows = scan.select(
        "*", split, (monotonically_increasing_id() % 2**_ROW_BITS).alias(id_column)
    )
    with_offsets = rows.join(broadcast_if_small(splits), "_split")
    return with_offsets.withColumn(id_column, col("_first") + col(id_column)).drop(
        "_split", "_first"
    )


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
