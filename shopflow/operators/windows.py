"""Labelled 10-second tumbling event-time windows.

Windows are [stt, edt) aligned on the epoch; labels are UTC+8
'yyyy-MM-dd HH:mm:ss' texts and cur_date is the UTC+8 date of stt. On a
bounded DataFrame the window start is plain arithmetic; on a stream the
same labels are taken from Spark's `window()` so the watermark can close
windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timecols import local_date_of_seconds, local_time_of_seconds

WINDOW_SECONDS = 10


def window_start(sec: Column, size: int = WINDOW_SECONDS) -> Column:
    return F.floor(sec / size) * size


def window_labels(start_sec: Column, size: int = WINDOW_SECONDS) -> list[Column]:
    return [local_time_of_seconds(start_sec).alias("stt"), local_time_of_seconds(start_sec + size).alias("edt"),
            local_date_of_seconds(start_sec).alias("cur_date")]


def tumbling(df: DataFrame, sec: Column, keys: list[str], measures: list[Column],
             size: int = WINDOW_SECONDS) -> DataFrame:
    """Aggregate a bounded DataFrame per window and keys; only windows with rows appear."""
    agg = df.withColumn("_w", window_start(sec, size)).groupBy("_w", *keys).agg(*measures)
    return agg.select(*window_labels(F.col("_w"), size), *[c for c in agg.columns if c != "_w"])


def stream_tumbling(df: DataFrame, sec: Column, keys: list[str], measures: list[Column], delay_seconds: int,
                    size: int = WINDOW_SECONDS, event_time: str | None = None) -> DataFrame:
    """Watermarked streaming aggregate; each window is emitted once, after the watermark passes it.

    `event_time` names a timestamp column that already carries the stream's
    watermark (set before an earlier stateful step); otherwise one is set here.
    """
    if event_time is not None:
        ev = df.withColumn("_et", F.col(event_time))
    else:
        ev = df.withColumn("_et", F.timestamp_seconds(sec)).withWatermark("_et", f"{delay_seconds} seconds")
    agg = ev.groupBy(F.window("_et", f"{size} seconds").alias("_win"), *keys).agg(*measures)
    start = F.unix_seconds(F.col("_win.start"))
    return agg.select(*window_labels(start, size), *[c for c in agg.columns if c != "_win"])
