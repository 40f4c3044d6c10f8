"""Typed access to the app's behaviour log.

Each message holds one JSON record per app start or page view with the
sections common, page, displays, actions, start, err and `ts` (epoch
milliseconds). Leaf values are strings except `ts`, `actions.ts`, the start
counters and `err.error_code`; a JSON number in a string field keeps its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timecols import local_date_of_millis

COMMON = (
    "struct<ar:string,ba:string,ch:string,is_new:string,md:string,mid:string,os:string,"
    "sid:string,uid:string,vc:string>"
)
PAGE = (
    "struct<during_time:string,item:string,item_type:string,last_page_id:string,page_id:string,"
    "from_pos_id:string,from_pos_seq:string,refer_id:string>"
)
ACTIONS = "array<struct<action_id:string,item:string,item_type:string,ts:bigint>>"
DISPLAYS = "array<struct<display_type:string,item:string,item_type:string,pos_id:string,pos_seq:string>>"
START = (
    "struct<entry:string,first_open:bigint,loading_time:bigint,open_ad_id:bigint,open_ad_ms:bigint,"
    "open_ad_skip_ms:bigint>"
)
ERR = "struct<error_code:bigint,msg:string>"

RECORD_SCHEMA = (
    f"common {COMMON}, page {PAGE}, actions {ACTIONS}, displays {DISPLAYS}, "
    f"start {START}, err {ERR}, ts bigint"
)
SECTIONS = ("common", "page", "actions", "displays", "start", "err", "ts")


def parse_log(log_topic: DataFrame) -> DataFrame:
    """Every message with its record parsed: msg_offset, payload, the sections, dt.

    Payloads that are not JSON objects give null sections; `ts` is null unless
    it is a JSON integer. dt is the UTC+8 day of `ts`.
    """
    rec = F.from_json(F.col("payload"), RECORD_SCHEMA)
    return (
        log_topic.select("msg_offset", "payload", rec.alias("r"))
        .select("msg_offset", "payload", *[F.col(f"r.{s}").alias(s) for s in SECTIONS])
        .withColumn("dt", local_date_of_millis("ts"))
    )


def log_records(log_topic: DataFrame, days: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Parsed records with a numeric ts, optionally restricted to days, identical payloads once.

    Filtering reads only `ts`; the deduplication shuffles the raw payload and
    its offset; only surviving records are fully parsed.
    """
    if days is not None and "dt" in log_topic.columns:  # a log that landed by day: other days' folders are not read
        log_topic = log_topic.filter(F.col("dt").isin(days))
    ts = F.from_json(F.col("payload"), "ts bigint")["ts"]
    pre = log_topic.select("msg_offset", "payload", ts.alias("_ts")).filter(F.col("_ts").isNotNull())
    if days is not None:
        pre = pre.filter(local_date_of_millis("_ts").isin(days))
    raw = pre.select("msg_offset", "payload")
    if dedupe:
        raw = raw.groupBy("payload").agg(F.min("msg_offset").alias("msg_offset")).select("msg_offset", "payload")
    return parse_log(raw)


def is_blank(col: Column) -> Column:
    """Null, empty or only white space (full-width space included)."""
    return col.isNull() | (F.regexp_replace(col, r"[\s　]", "") == "")


def page_views(log_topic: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Records with a non-blank page_id and device id, identical payloads once."""
    return log_records(log_topic, days).filter(
        ~is_blank(F.col("page.page_id")) & ~is_blank(F.col("common.mid"))
    )


def read_log(log_topic: DataFrame, day: str) -> DataFrame:
    """One day's behaviour records with the nested log schema (repeats kept)."""
    return (
        parse_log(log_topic)
        .filter(F.col("ts").isNotNull() & (F.col("dt") == day))
        .select(*SECTIONS, "dt")
    )
