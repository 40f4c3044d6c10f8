"""Copying shop tables in from a relational database and report tables out to one.

Import snapshots database tables into the daily dump layout the warehouse
reads (`source_table`, `dt`, tab-separated `line`, empty field = null):
integer columns become bigint text, float and double keep their value, all
other types become strings. A table split into shards is the union of its
shards. Reads are partitioned on a numeric column when one is given, so the
copy runs in parallel instead of through one connection.

Export writes rows to a staging table and then replaces the target's rows
with the same key in one transaction in the database.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _typed(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _INTEGERS):
            cols.append(F.col(f.name).cast("bigint").alias(f.name))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.DecimalType) and f.dataType.scale == 0:
            cols.append(F.col(f.name).cast("bigint").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                    num_partitions: int = 16) -> DataFrame:
    """One database table, read in parallel slices of `partition_column` when given."""
    if partition_column and bounds:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def as_dump_lines(df: DataFrame, table: str, day: str) -> DataFrame:
    """Rows as dump lines: fields in column order, tab separated, null as an empty field."""
    typed = _typed(df)
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in typed.columns])
    return typed.select(F.lit(table).alias("source_table"), F.lit(day).alias("dt"), line.alias("line"))


def import_jdbc(spark: SparkSession, url: str, tables: dict[str, list[str]], day: str, properties: dict,
                out_path: str, partitioning: dict[str, tuple[str, int, int]] | None = None) -> DataFrame:
    """Snapshot tables into gzip text files under `<out_path>/source_table=<t>/dt=<day>`.

    `tables` maps each exported name to its shard tables (usually just one).
    Returns the dump lines written.
    """
    parts = []
    for name, shards in tables.items():
        spec = (partitioning or {}).get(name)
        column, bounds = (spec[0], (spec[1], spec[2])) if spec else (None, None)
        reads = [read_jdbc_table(spark, url, s, properties, column, bounds) for s in shards]
        rows = reduce(lambda a, b: a.unionByName(b), reads)
        lines = as_dump_lines(rows, name, day)
        lines.select("line").write.mode("overwrite").option("compression", "gzip").text(
            f"{out_path}/source_table={name}/dt={day}")
        parts.append(lines)
    return reduce(lambda a, b: a.unionByName(b), parts)


def export_jdbc(df: DataFrame, url: str, table: str, keys: list[str], properties: dict,
                staging_table: str | None = None) -> None:
    """Replace the target rows having the same key as `df`'s rows, in one database transaction."""
    staging = staging_table or f"{table}_staging"
    df.write.mode("overwrite").jdbc(url, staging, properties=properties)
    match = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    cols = ", ".join(df.columns)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})")
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def export_lines(df: DataFrame) -> DataFrame:
    """Report rows as tab-separated text with null written as \\N, for bulk loaders."""
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns])
                     .alias("line"))
