"""Readers for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from candlemill.execution import create_local_dataframe
from candlemill.schemas import INPUT_SCHEMAS
from candlemill.settings import get_files_per_batch

# The first run has no signal log yet, and may start before the first fetch.
_OPTIONAL_TABLES = {"signal_log", "candle_payloads"}


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema; a missing optional table is treated as empty."""
    try:
        return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            f"{folder}/{table_name}.parquet"
        )
    except AnalysisException as error:
        if table_name in _OPTIONAL_TABLES and error.getCondition() == "PATH_NOT_FOUND":
            return create_local_dataframe(spark, [], INPUT_SCHEMAS[table_name])
        raise


def stream_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table as a file stream, oldest file first.

    By default a micro-batch includes all available files, so their order doesn't matter.
    Limit the files per batch to process a backlog whose files are in arrival order.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if max_files := get_files_per_batch(spark):
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A file stream requires a directory or a glob; the braces turn a single file into a glob.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")
