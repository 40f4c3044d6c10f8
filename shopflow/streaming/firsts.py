"""The first row of every key and day on a stream, with what was seen before in Spark's keyed state.

This takes two linked streams. The first reduces each micro-batch to its own
first row per key and day, so that a key with a large share of all rows
fills no task. The second passes those on whose key has none of that day yet.
It reads and writes the state of its own keys only, so its cost follows the size
of the micro-batch and not the number of keys ever seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.storage import path_exists
from shopflow.streaming import topics


def _first_of_batch(path: str, keys: list[str], order: list[str], then: Callable[[], None]) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch's first rows into a folder of its own and calls `then`. A retry keeps a complete folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch={batch_id}"
        if not path_exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            first = F.min_by(F.struct(*batch.columns), F.struct(*order)).alias("first")
            batch.groupBy(*keys).agg(first).select("first.*").write.mode("overwrite").parquet(folder)
        then()

    return write


def unseen(found: DataFrame, keys: list[str], keep_days: int = 2) -> DataFrame:
    """Of a stream of rows with `day`, at most one per key in a micro-batch, those whose key was not seen before.

    The keys include `day`. Once a row is `keep_days` newer than a day, rows of that day are late and
    dropped, and what was seen of it is forgotten: a late row is never first a second time. Days to
    come, from wrong clocks, count as the present one.
    """
    timed = found.withColumn("day_time", F.least(F.to_timestamp("day"), F.current_timestamp()))
    return timed.withWatermark("day_time", f"{keep_days} days").dropDuplicatesWithinWatermark(keys).drop("day_time")


def first_of_day_stream(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], order: list[str],
                        rule: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run both streams over `rows` until they are drained; returns the first rows as a stream for the next step.

    The second stream takes up each micro-batch of the first before the next one starts, so an earlier one's rows go first.
    It passes on what is `unseen`, or what another stateful `rule` makes of the rows.
    """
    keys = [*keys, "day"]

    def pass_on() -> None:
        found = topics.read_written(spark, f"{path}/found")
        topics.run_to_files(rule(found) if rule else unseen(found, keys), f"{path}/firsts", f"{path}/checkpoint-firsts")

    topics.run_foreach_batch(rows, _first_of_batch(f"{path}/found", keys, order, pass_on), f"{path}/checkpoint-found")
    return topics.read_written(spark, f"{path}/firsts")
