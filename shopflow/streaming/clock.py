"""Letting a stream finish a bounded input.

Windows and stream joins wait for the watermark, which only later events
move. When an input has ended, no later event comes and the last results
would stay in state. A clock is a second, tiny source that holds nothing but
event times: one time written to it after the last event lets the watermark
pass everything that still waits. A topic that goes on needs its clock left
alone, as rows older than it count as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.sources.storage import path_exists

#: How far past the last event the clock is set: longer than any window, join bound and allowed delay together.
AFTER_LAST_EVENT = "INTERVAL 1 HOUR"


def with_clock(rows: DataFrame, event_time: str, clock: str | None) -> DataFrame:
    """The stream's rows and the clock's times, which have null in all other columns.

    Belongs before `withWatermark`. Without a clock the rows are returned as they are.
    """
    if clock is None:
        return rows
    spark = rows.sparkSession
    if not path_exists(spark, clock):
        spark.createDataFrame([], "at timestamp").write.parquet(clock)
    times = spark.readStream.schema("at timestamp").parquet(clock).select(F.col("at").alias(event_time))
    return rows.unionByName(times, allowMissingColumns=True)


def input_ended(ended: bool | None, out_dir: str | None) -> bool:
    """Whether a job's input ends with this run: if not said, when no later run can continue from its folder."""
    return out_dir is None if ended is None else ended


def drain(start: Callable[[], StreamingQuery], clock: str | None = None) -> None:
    """Run a stream until its input is read; with a clock, also until nothing waits in its state.

    `start` starts the query from its checkpoint. Once the clock is set, rows
    of a later run that are older than it count as late.
    """
    query = start()
    query.awaitTermination()
    if clock is None:
        return
    seen = [t for p in query.recentProgress for t in (p.eventTime.get("max"), p.eventTime.get("watermark")) if t]
    if seen:
        last = SparkSession.active().createDataFrame([(max(seen),)], "seen string")
        last.select((F.to_timestamp("seen") + F.expr(AFTER_LAST_EVENT)).alias("at")).write.mode("append").parquet(clock)
        start().awaitTermination()
