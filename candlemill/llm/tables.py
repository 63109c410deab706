"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, widening narrower numeric types."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table that would otherwise be processed by one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = len(df.inputFiles()) == 1 and df.rdd.getNumPartitions() <= parallelism
    return df.repartition(parallelism) if is_small else df
