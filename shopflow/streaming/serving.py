"""Serving tables of window metrics, upserted from streaming micro-batches.

A serving table is partitioned by `cur_date` and keyed by the window and its
dimensions; a row with the same key replaces the stored one. Each
micro-batch rewrites only the `cur_date` partitions it touches: stored rows
of those days that the batch does not replace are kept. The merged days are
staged before writing, so a batch never overwrites what it is reading, and a
retried batch writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.windows import stream_tumbling
from shopflow.scratch import stage
from shopflow.sources.storage import path_exists, write_partitions
from shopflow.streaming.clock import with_clock
from shopflow.streaming.state import state_partitions
from shopflow.streaming.topics import run_foreach_batch


def not_replaced(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The stored rows whose key no new row has.

    Never a broadcast: a batch that only closes windows has no input by which Spark could estimate its
    size, and all its rows would go through the driver.
    """
    same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(new[k]) for k in keys])
    return stored.join(new.hint("merge"), same, "left_anti")


def upsert_windows(batch: DataFrame, table_path: str, keys: list[str]) -> None:
    """Replace rows with the same key (nulls compare equal) in the touched cur_date partitions."""
    spark = batch.sparkSession
    new = stage(batch)
    merged = new
    if path_exists(spark, table_path):
        stored = spark.read.schema(new.schema).option("basePath", table_path).parquet(table_path)
        days = [r["cur_date"] for r in new.select("cur_date").distinct().collect()]  # few: a batch's windows
        touched = stored.filter(F.col("cur_date").isin(days))
        merged = stage(not_replaced(touched, new, keys).unionByName(new))
    write_partitions(merged.select(*new.columns), table_path, ["cur_date"])


def run_window_stream(rows: DataFrame, sec, keys: list[str], measures: list, delay_seconds: int,
                      table_path: str, checkpoint: str, event_time: str | None = None, clock: str | None = None,
                      complete: Callable[[DataFrame], DataFrame] = lambda windows: windows, ended: bool = False) -> None:
    """Aggregate a stream in 10-second event-time windows and upsert each closed window once.

    Windows are emitted once the watermark (latest event time minus the
    delay) passes their end; rows arriving for a closed window are dropped.
    With a `clock` the input can be `ended` once it is read, and the last
    windows are emitted too; rows then need a `msg_offset`. `complete` may add columns to
    the closed windows, such as names.
    """
    if event_time is None:
        event_time = "event_time"
        rows = with_clock(rows.withColumn(event_time, F.timestamp_seconds(sec)), event_time, clock).withWatermark(
            event_time, f"{delay_seconds} seconds")
    if clock is not None:
        measures = [*measures, F.count("msg_offset").alias("_rows")]  # none in a window that only the clock fell into
    agg = stream_tumbling(rows, sec, keys, measures, delay_seconds, event_time=event_time)
    if clock is not None:
        agg = agg.filter("_rows > 0").drop("_rows")
    key_cols = ["stt", "edt", "cur_date", *keys]
    with state_partitions(rows.sparkSession):
        run_foreach_batch(agg, lambda b, _id: upsert_windows(complete(b), table_path, key_cols), checkpoint,
                          clock if ended else None)


def read_serving(spark, table_path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
