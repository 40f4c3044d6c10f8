"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("log_topic", "db_topic", "db_dumps", "rule_changes", "holiday_days", "keyword_vocab")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over all cores when they arrive in fewer partitions than cores.

    Used on streaming micro-batches, whose partitions follow the source's
    (a topic with fewer partitions than the cluster has cores), before the
    CPU-bound JSON parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df

