"""Real-time jobs that read what other streams wrote: one function (spark, tables_dir) each.

Every step is a Structured Streaming query with a checkpoint of its own. It
appends to a folder that the next one reads as its source, so a restarted
job neither loses nor repeats rows. The last windows wait for later events,
unless the input has `ended`; without an `out_dir` to continue from it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timecols import local_date_of_millis, local_date_of_seconds, seconds_of_millis
from shopflow.jobs import REPORT_DAY
from shopflow.plans import dimensions as dims
from shopflow.scratch import new_work_dir
from shopflow.settings import MONEY
from shopflow.sources.behaviorlog import is_blank
from shopflow.sources.changefeed import shop_changes
from shopflow.sources.dumps import dump_table
from shopflow.stream_jobs import order_detail_stream_run
from shopflow.streaming import behavior, facts, topics, windows
from shopflow.streaming.clock import input_ended, with_clock
from shopflow.streaming.firsts import first_of_day_stream
from shopflow.streaming.keyed import first_logins, firsts_of_days, line_deltas
from shopflow.streaming.serving import read_serving, run_window_stream
from shopflow.tables import read_table

LOGIN_SERVING = "stt string, edt string, back_ct bigint, uu_ct bigint, cur_date string"
ORDER_SERVING = "stt string, edt string, order_uu_ct bigint, order_new_ct bigint, cur_date string"
SKU_SERVING = ("stt string, edt string, sku_id string, " + ", ".join(f"{c} string" for c in windows.SKU_NAMES)
               + f", original_amount {MONEY}, activity_reduce_amount {MONEY}, coupon_reduce_amount {MONEY}, "
               f"order_amount {MONEY}, cur_date string")
PROVINCE_SERVING = ("stt string, edt string, province_id string, province_name string, order_count bigint, "
                    f"order_amount {MONEY}, cur_date string")


def login_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        delay_seconds: int = 5,
                        ended: bool | None = None) -> DataFrame:
    """Users' first logins of the day per 10-second window, and how many of them were away for over 7 days."""
    out = out_dir or new_work_dir(spark, "login-window")
    topics.run_foreach_batch(topics.read_topic(spark, tables_dir, "log_topic"),
                             behavior.log_batch_writer(spark, f"{out}/log"), f"{out}/checkpoint-log")
    last = F.col("page.last_page_id")
    logins = topics.read_written(spark, f"{out}/log/page").filter(
        ~is_blank(F.col("common.uid")) & (is_blank(last) | (last == "login"))).select(
        "msg_offset", "ts", F.col("common.uid").alias("uid"), local_date_of_millis("ts").alias("day"))
    firsts = first_of_day_stream(spark, logins, f"{out}/firsts", ["uid"], ["ts", "msg_offset"], first_logins)
    run_window_stream(firsts, seconds_of_millis("ts"), [],
                      [F.sum("back").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")], delay_seconds,
                      f"{out}/serving", f"{out}/checkpoint-window", clock=f"{out}/clock",
                      ended=input_ended(ended, out_dir))
    return read_serving(spark, f"{out}/serving", LOGIN_SERVING)


def _line_messages(spark: SparkSession, out: str) -> DataFrame:
    """Every message of the order-line topic, as a stream."""
    return topics.read_messages(spark, f"{out}/lines/topic", facts.LINE_MESSAGE, streaming=True)


def order_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, delay_seconds: int = 3,
                        ended: bool | None = None) -> DataFrame:
    """Users' first order of the day per 10-second window, and how many of them had never ordered before.

    A user's last day with an order stays in keyed state.
    """
    out = out_dir or new_work_dir(spark, "order-window")
    order_detail_stream_run(spark, tables_dir, out_dir=f"{out}/lines", ended=input_ended(ended, out_dir))
    orders = _line_messages(spark, out).filter("user_id IS NOT NULL").select(
        "msg_offset", "ts", F.col("user_id").alias("uid"), local_date_of_seconds("ts").alias("day"))
    firsts = first_of_day_stream(spark, orders, f"{out}/firsts", ["uid"], ["ts", "msg_offset"], firsts_of_days)
    never_before = F.col("away_days").isNull().cast("bigint")
    run_window_stream(firsts, F.col("ts"), [],
                      [F.count("uid").alias("order_uu_ct"), F.sum(F.when(F.col("uid").isNotNull(), never_before)).alias("order_new_ct")],
                      delay_seconds, f"{out}/serving", f"{out}/checkpoint-window", clock=f"{out}/clock",
                      ended=input_ended(ended, out_dir))
    return read_serving(spark, f"{out}/serving", ORDER_SERVING)


def _line_delta_stream(spark: SparkSession, tables_dir: str, out: str, ended: bool) -> DataFrame:
    """Joined order lines with their revision deltas, as a stream."""
    order_detail_stream_run(spark, tables_dir, out_dir=f"{out}/lines", ended=ended)
    lines = _line_messages(spark, out).withColumn("event_time", F.timestamp_seconds("ts"))
    topics.run_to_files(line_deltas(lines.withWatermark("event_time", "30 seconds")), f"{out}/deltas",
                        f"{out}/checkpoint-deltas")
    return topics.read_written(spark, f"{out}/deltas")


def sku_order_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, day: str = REPORT_DAY,
                            delay_seconds: int = 5,
                            ended: bool | None = None) -> DataFrame:
    """Order amounts per 10-second window and SKU, lines that were sent again counted once.

    Names are looked up for closed windows only.
    """
    out = out_dir or new_work_dir(spark, "sku-order-window")
    names = windows.sku_names(dims.dim_sku(read_table(spark, tables_dir, "db_dumps"), day))
    columns = [c.split()[0] for c in SKU_SERVING.split(", ")]
    deltas = _line_delta_stream(spark, tables_dir, out, input_ended(ended, out_dir))
    run_window_stream(deltas, F.col("ts"), ["sku_id"], windows.sku_amounts(),
                      delay_seconds, f"{out}/serving", f"{out}/checkpoint-window", clock=f"{out}/clock",
                      ended=input_ended(ended, out_dir),
                      complete=lambda closed: closed.join(names, "sku_id", "left").select(columns))
    return read_serving(spark, f"{out}/serving", SKU_SERVING)


def province_order_window_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 day: str = REPORT_DAY, delay_seconds: int = 5,
                                 ended: bool | None = None) -> DataFrame:
    """Orders and their amount per 10-second window and province, lines that were sent again counted once.

    A window's order ids are held until it closes, as streams have no exact distinct count.
    """
    out = out_dir or new_work_dir(spark, "province-order-window")
    names = windows.province_names(dims.dim_province(read_table(spark, tables_dir, "db_dumps"), day))
    columns = [c.split()[0] for c in PROVINCE_SERVING.split(", ")]
    measures = [F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"),
                F.sum("total_delta").cast(MONEY).alias("order_amount")]
    deltas = _line_delta_stream(spark, tables_dir, out, input_ended(ended, out_dir))
    run_window_stream(deltas, F.col("ts"), ["province_id"], measures,
                      delay_seconds, f"{out}/serving", f"{out}/checkpoint-window", clock=f"{out}/clock",
                      ended=input_ended(ended, out_dir),
                      complete=lambda closed: closed.join(names, "province_id", "left").select(columns))
    return read_serving(spark, f"{out}/serving", PROVINCE_SERVING)


def payment_success_stream_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               before_seconds: int = 900, after_seconds: int = 5, delay_seconds: int = 5,
                               ended: bool | None = None) -> DataFrame:
    """Order lines of successful payments, joined as two streams and written as a topic keyed by line.

    Lines are those timed from `before_seconds` before to `after_seconds` after
    their payment. A line that was sent again is written again; the result is the topic's keyed view, in
    which the latest message of a line counts.
    """
    out, b = out_dir or new_work_dir(spark, "payment-success"), F.expr
    order_detail_stream_run(spark, tables_dir, out_dir=f"{out}/lines", ended=input_ended(ended, out_dir))
    clock, delay = f"{out}/clock", f"{delay_seconds} seconds"
    lines = with_clock(_line_messages(spark, out).withColumn("line_time", F.timestamp_seconds("ts"))
                       .withColumnRenamed("ts", "line_ts"), "line_time", clock).withWatermark("line_time", delay)
    changes = shop_changes(topics.read_topic(spark, tables_dir, "db_topic"), tables=["payment_info"], dedupe=False)
    pays = with_clock(facts.payment_rows(changes).withColumn("pay_time", F.timestamp_seconds("p_ts")), "pay_time",
                      clock).withWatermark("pay_time", delay)
    near = F.col("line_time").between(F.col("pay_time") - b(f"INTERVAL {before_seconds} SECONDS"),
                                      F.col("pay_time") + b(f"INTERVAL {after_seconds} SECONDS"))
    names = dump_table(read_table(spark, tables_dir, "db_dumps"), "base_dic", REPORT_DAY)
    paid = facts.paid_line_rows(pays.join(lines, (F.col("order_id") == F.col("p_order_id")) & near), names,
                                "line_ts", "msg_offset")
    topics.write_topic(paid, f"{out}/topic", f"{out}/checkpoint-topic", key="order_detail_id").awaitTermination()
    topic = spark.read.schema("key string, value string").parquet(f"{out}/topic")
    message = F.from_json("value", paid.schema)
    latest = topics.upsert_changelog(topic.withColumn("line_ts", message["line_ts"]).withColumn(
        "msg_offset", message["msg_offset"]), "key", ["line_ts", "msg_offset"])
    return latest.select(message.alias("m")).select("m.*").drop("line_ts", "msg_offset")
