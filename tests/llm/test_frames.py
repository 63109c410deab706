from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from candlemill.execution import create_local_dataframe
from candlemill.llm.frames import salted_lookup_join
from tests.builders import session_settings


def test_salted_lookup_join_distributes_skewed_keys_without_duplicating_rows(spark):
    key = when(col("id") < 600, "large").when(col("id") < 605, "small")
    df = spark.range(1000).withColumn("key", key)
    lookup_df = create_local_dataframe(
        spark, [("large", 1), ("small", 2), ("unused", 3)], "name string, no int"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_lookup_join(
            df, col("key"), xxhash64("id"), lookup_df, col("name"), 10
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert joined_df.columns == ["id", "key", "name", "no"]
    assert [row.no for row in sorted(rows)] == [1] * 600 + [2] * 5 + [None] * 395
    partition_ids = {
        key: {row.task for row in rows if row.key == key}
        for key in ("large", "small", None)
    }
    assert (
        len(partition_ids["small"]) == 1
        and min(len(partition_ids["large"]), len(partition_ids[None])) > 4
    )
