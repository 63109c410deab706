"""The task count for reading many small files is bounded by the core count. All data is synthetic."""

from uuid import uuid4

import pytest
from candlemill.sources.partitions import DailyPartitioning
from candlemill.sources.tables import Table
from tests.builders import collect_rows, session_settings

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
CSV_TEXT = "Datetime,Prediction\nfirst,LONG\nsecond,NONE\n"


def test_partition_discovery_task_count_is_bounded(spark, tmp_path):
    context = spark.sparkContext
    job_group = uuid4().hex
    max_tasks = max(8, 3 * context.defaultParallelism)
    df = spark.range(max_tasks + 40).selectExpr(
        "id", "timestamp_seconds(id * 86400) AS ts"
    )
    Table(spark, str(tmp_path), partitioning=DailyPartitioning()).replace(df)

    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, {LISTING_PARALLELISM_KEY: "10000"}):
            stored_df = Table(
                spark, str(tmp_path), partitioning=DailyPartitioning()
            ).read()
            assert spark.conf.get(LISTING_PARALLELISM_KEY) == "10000"
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)

    assert collect_rows(stored_df, "id", "ts") == collect_rows(df, "id", "ts")
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= max_tasks
