"""SparkSession builder with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect job results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Indicators are compute-heavy per shuffled byte, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Model fitting creates thousands of tiny broadcasts, and each allocates a whole block.
    "spark.broadcast.blockSize": "256k",
    # Prevent long-running streams from filling the shared directory with checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # By default, listing a few years of daily partitions launches one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the cluster's configuration."""
    builder = SparkSession.builder.appName("candlemill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
