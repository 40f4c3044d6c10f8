"""Writers for the warehouse's partitioned tables on plain files.

There is no transactional table format, so writes follow two rules:
replacing one partition overwrites exactly that folder, and a table that
must be rewritten whole (a report's history) is written as a new version
folder that readers only see once Spark has marked it complete.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_partition(df: DataFrame, table_path: str, value: str, column: str = "dt", fmt: str = "parquet") -> None:
    """Idempotently replace one partition folder `<table_path>/<column>=<value>`."""
    df.drop(column).write.mode("overwrite").format(fmt).save(f"{table_path}/{column}={value}")


def by_folder(rows: DataFrame, *columns: str) -> DataFrame:
    """Bring the rows of each partition folder together before a write, so that it gets few files and not one from every task.

    Spark splits large folders over several tasks.
    """
    return rows.hint("rebalance", *columns)


def write_partitions(df: DataFrame, table_path: str, columns: list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in `df`; other partitions are left alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).format(fmt).save(table_path))


def append_partition(df: DataFrame, table_path: str, value: str, column: str = "dt", fmt: str = "parquet") -> None:
    """Append rows to one partition folder."""
    df.drop(column).write.mode("append").format(fmt).save(f"{table_path}/{column}={value}")


def read_partitioned(spark: SparkSession, table_path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table with a declared schema, so partition values stay strings."""
    return spark.read.schema(schema).option("basePath", table_path).format(fmt).load(table_path)


# ------------------------------------------------------------------ versioned tables

def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    out = []
    for name in list_dirs(spark, path):
        if name.startswith("version=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(name)
    return sorted(out, key=lambda n: int(n.split("=", 1)[1]))


def read_versioned(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame | None:
    """The latest complete version of a versioned table, or None when there is none."""
    versions = _complete_versions(spark, path)
    if not versions:
        return None
    return spark.read.schema(schema).format(fmt).load(f"{path}/{versions[-1]}")


def write_versioned(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write `df` as a new version; a failed write leaves the previous version current."""
    spark = df.sparkSession
    versions = _complete_versions(spark, path)
    nxt = max([int(v.split("=", 1)[1]) for v in versions] + [int(time.time() * 1000)]) + 1
    target = f"{path}/version={nxt}"
    df.write.mode("errorifexists").format(fmt).save(target)
    return target


def append_report_history(spark: SparkSession, history_path: str, rows: DataFrame, day: str,
                          replace_day: bool = False) -> DataFrame:
    """Keep a report's history as the distinct union of stored rows and a new day's rows.

    With `replace_day`, stored rows whose dt equals `day` are removed first, so
    a re-run on changed input replaces the day instead of keeping both. The
    whole history is rewritten as a new version; the old one stays readable
    until the new one is complete.
    """
    schema = rows.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    stored = read_versioned(spark, history_path, schema)
    if stored is not None and replace_day:
        stored = stored.filter(F.col("dt") != day)
    merged = rows if stored is None else stored.unionByName(rows)
    write_versioned(merged.distinct(), history_path)
    return read_versioned(spark, history_path, schema)
