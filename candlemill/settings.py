"""Deployment settings, read from the Spark configuration or the environment.

If a setting such as ``spark.candlemill.runTime`` is not set on the session, it falls back to the
corresponding environment variable (``CANDLEMILL_RUN_TIME``), which a scheduler can provide.
"""

import os
import re
from datetime import datetime

from pyspark.sql import SparkSession

from candlemill.functions.times import as_utc

BLOCK_ROWS = "spark.candlemill.blockRows"
BROADCAST_ROWS = "spark.candlemill.broadcastRows"
FILES_PER_BATCH = "spark.candlemill.filesPerBatch"
LOCAL_DIR = "spark.candlemill.localDir"
READ_AHEAD_BYTES = "spark.candlemill.readAheadBytes"
RUN_TIME = "spark.candlemill.runTime"


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return a setting from the session or the environment, or None if it is unset."""
    env_var = re.sub(r"\.|(?=[A-Z])", "_", name.removeprefix("spark.")).upper()
    return spark.conf.get(name, None) or os.environ.get(env_var)


def resolve_run_time(spark: SparkSession, run_time: datetime | None) -> datetime:
    """Return ``run_time`` in UTC, falling back to the configured run time.

    Raises ValueError if neither is set. Jobs never read the clock, so reruns are deterministic.
    """
    configured = get_setting(spark, RUN_TIME)
    if not (run_time or configured):
        raise ValueError(f"pass run_time, or set {RUN_TIME}")
    return as_utc(run_time or datetime.fromisoformat(configured))


def block_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key to process in one block; larger keys are split."""
    return int(get_setting(spark, BLOCK_ROWS) or 200_000)


def get_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(get_setting(spark, BROADCAST_ROWS) or 200_000)


def get_files_per_batch(spark: SparkSession) -> int | None:
    """Return the maximum number of input files per micro-batch, or None for no limit."""
    limit = get_setting(spark, FILES_PER_BATCH)
    return int(limit) if limit else None


def get_read_ahead_bytes(spark: SparkSession) -> int:
    """Return the bytes a Python worker buffers before emitting output; by default one batch."""
    return int(get_setting(spark, READ_AHEAD_BYTES) or 0)
