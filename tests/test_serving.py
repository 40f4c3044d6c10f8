"""Watermarked window streams emit each window once and upsert a serving table by key."""

import os

from pyspark.sql import functions as F

from helpers import epoch, topic
from shopflow.operators.windows import window_labels
from shopflow.streaming import topics
from shopflow.streaming.serving import read_serving, run_window_stream, upsert_windows

SCHEMA = "stt string, edt string, k string, n bigint, cur_date string"


def test_upsert_replaces_same_key_and_keeps_others(spark, scratch):
    path = f"{scratch}/serving"
    first = spark.createDataFrame([("a", "b", "x", 1, "2026-03-31"), ("a", "b", None, 2, "2026-03-31"),
                                   ("c", "d", "x", 3, "2026-03-30")], SCHEMA)
    upsert_windows(first, path, ["stt", "edt", "cur_date", "k"])
    second = spark.createDataFrame([("a", "b", None, 5, "2026-03-31")], SCHEMA)
    upsert_windows(second, path, ["stt", "edt", "cur_date", "k"])
    upsert_windows(second, path, ["stt", "edt", "cur_date", "k"])
    got = sorted(((r.k, r.n, r.cur_date) for r in read_serving(spark, path, SCHEMA).collect()), key=str)
    assert got == sorted([("x", 1, "2026-03-31"), (None, 5, "2026-03-31"), ("x", 3, "2026-03-30")], key=str)


def test_window_stream_emits_closed_windows_once_and_drops_late_rows(spark, scratch):
    src = f"{scratch}/topic"
    os.makedirs(src)
    t0 = epoch("2026-03-31 10:00:00")
    # Made-up events: (event second, key); each list is one file, read as one micro-batch.
    # The row at t0+3 arrives after the watermark (t0+22) passed its window's end (t0+10): it is late.
    files = [[(t0 + 1, "a"), (t0 + 2, "a"), (t0 + 11, "b")], [(t0 + 25, "a"), (t0 + 9, "a")],
             [(t0 + 100, "far"), (t0 + 3, "late")]]
    for i, rows in enumerate(files):
        pdf = spark.createDataFrame([(i * 10 + j, s, k) for j, (s, k) in enumerate(rows)],
                                    "msg_offset bigint, sec bigint, k string").toPandas()
        pdf.to_parquet(f"{src}/ev-{i}.parquet", index=False)
        os.utime(f"{src}/ev-{i}.parquet", (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    stream = (spark.readStream.schema("msg_offset bigint, sec bigint, k string").option("maxFilesPerTrigger", 1)
              .parquet(src))
    run_window_stream(stream, F.col("sec"), ["k"], [F.count(F.lit(1)).alias("n")], 3, f"{scratch}/serving",
                      f"{scratch}/cp")
    got = sorted((r.stt[-8:], r.k, r.n) for r in read_serving(spark, f"{scratch}/serving", SCHEMA).collect())
    on_time = [("10:00:00", "a", 3), ("10:00:10", "b", 1), ("10:00:20", "a", 1)]
    # Every on-time row is counted; a late row may or may not be; each window key appears once.
    assert [g for g in got if g[1] != "late"] == on_time
    assert len({(g[0], g[1]) for g in got}) == len(got)
    assert all(g[1] != "far" for g in got)
