"""Topic sources and sinks for streaming jobs.

A topic is read either from Kafka (`format="kafka"`) or from Parquet files
(a file `<name>.parquet`, a folder of that name as Spark writes it, and later
deliveries `<name>-*.parquet`) holding `msg_offset`, `append_time` and `payload` columns
(`format="files"`), always from the earliest offset. Null payloads pass
through; jobs drop them when they fail to parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.streaming.clock import drain
from shopflow.streaming.state import state_partitions

TOPIC_SCHEMA = "msg_offset bigint, append_time timestamp, payload string"


def read_topic(spark: SparkSession, location: str, name: str, format: str = "files",
               max_files_per_trigger: int = 1000, options: dict | None = None) -> DataFrame:
    """Stream a topic as (msg_offset, append_time, payload)."""
    if format == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", name)
                  .option("startingOffsets", "earliest").option("kafka.bootstrap.servers", location))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("append_time"),
                                    F.col("value").cast("string").alias("payload"))
    return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{location.rstrip('/')}/{name}{{,-*}}.parquet"))


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """The rows that an earlier step wrote, as a stream."""
    return (spark.readStream.schema(spark.read.option("recursiveFileLookup", "true").parquet(path).schema)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(path))


def each_payload_once(topic: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop repeated deliveries, however late they come.

    What stays in state is 16 bytes of hash per message, for good. With a `horizon` it is dropped after that
    much arrival time, and later repeats pass.
    """
    hashed = topic.withColumn("payload_hash", F.unhex(F.md5("payload")))
    once = (hashed.withWatermark("append_time", horizon).dropDuplicatesWithinWatermark(["payload_hash"]) if horizon
            else hashed.dropDuplicates(["payload_hash"]))
    return once.drop("payload_hash")


def write_topic(df: DataFrame, path: str, checkpoint: str, key: str | None = None,
                trigger_once: bool = True) -> StreamingQuery:
    """Append rows as JSON messages (`key`, `value`) to a topic folder."""
    cols = [c for c in df.columns]
    out = df.select((F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                    F.to_json(F.struct(*cols)).alias("value"))
    w = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    with state_partitions(df.sparkSession):
        return (w.trigger(availableNow=True) if trigger_once else w).start(path)


def run_to_topic(df: DataFrame, path: str, checkpoint: str, key: str, clock: str | None = None) -> None:
    """Run a streaming DataFrame until drained, appending keyed messages to a topic folder. A `clock` ends the input."""
    drain(lambda: write_topic(df, path, checkpoint, key), clock)


def read_messages(spark: SparkSession, path: str, schema: str, streaming: bool = False) -> DataFrame:
    """The rows in the values of a keyed topic folder, every message or as a stream of them."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema("key string, value string").parquet(path).select(F.from_json("value", schema).alias("m")).select("m.*")


def run_to_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 clock: str | None = None) -> None:
    """Run a streaming DataFrame until its input is drained, appending to Parquet files. A `clock` ends the input."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with state_partitions(df.sparkSession):
        drain(lambda: w.trigger(availableNow=True).start(path), clock)


def run_foreach_batch(df: DataFrame, func, checkpoint: str, clock: str | None = None) -> None:
    """Run a streaming DataFrame until drained, handing each micro-batch to `func(batch, batch_id)`. A `clock` ends the input."""
    w = df.writeStream.foreachBatch(func).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    drain(w.start, clock)


def upsert_changelog(changelog: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Compact a keyed changelog: the last value per key wins, a null value (tombstone) deletes the key."""
    last = changelog.groupBy(key).agg(F.max_by(F.col("value"), F.struct(*order)).alias("value"))
    return last.filter(F.col("value").isNotNull())
