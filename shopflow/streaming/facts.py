"""Real-time fact streams derived from the change feed.

Each function is the job's relational definition over change rows; the
stream-to-stream joins bound matching by event time, so their state can be
dropped once the watermark passes the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timecols import local_date_of_seconds
from shopflow.operators.firsts import first_of_day, revision_deltas
from shopflow.plans.facts import cart_additions, latest_by_key, original_amount, payment_successes
from shopflow.settings import MONEY, ORDER_CANCELLED
from shopflow.sources.changefeed import field, fields, shop_changes

CART_COLUMNS = ["id", "user_id", "sku_id", "cart_price", "sku_num", "img_url", "sku_name", "is_checked",
                "create_time", "operate_time", "is_ordered", "order_time"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time", "split_total_amount",
                "split_activity_amount", "split_coupon_amount"]

#: The fields of an order line's message in its topic.
LINE_MESSAGE = (f"id string, order_id string, sku_id string, sku_name string, order_price {MONEY}, sku_num bigint, create_time string, "
                f"split_total_amount {MONEY}, split_activity_amount {MONEY}, split_coupon_amount {MONEY}, user_id string, "
                "province_id string, activity_id string, activity_rule_id string, coupon_id string, ts bigint, msg_offset bigint")


def comment_facts(changes: DataFrame, dic: DataFrame) -> DataFrame:
    """New comments with the rating's name; unknown ratings are dropped (inner match)."""
    names = dic.select(F.col("dic_code").alias("appraise"), F.col("dic_name").alias("appraise_name"))
    rows = changes.filter((F.col("source_table") == "comment_info") & (F.col("type") == "insert")).select(
        *fields(["id", "user_id", "sku_id", "order_id", "appraise", "comment_txt", "create_time"]), "ts")
    return rows.join(names, "appraise").select("id", "user_id", "sku_id", "order_id", "appraise", "appraise_name",
                                                 "comment_txt", "create_time", "ts")


def cart_add_rows(changes: DataFrame) -> DataFrame:
    """Cart additions with every cart column, sku_num replaced by the added units, ts and msg_offset."""
    ch = changes.filter((F.col("source_table") == "cart_info") & F.col("type").isin("insert", "update"))
    return cart_additions(ch).select(
        "msg_offset", *[(F.col("added").alias("sku_num") if c == "sku_num" else field(c)) for c in CART_COLUMNS], "ts")


def order_line_rows(changes: DataFrame, bound_seconds: int = 5) -> DataFrame:
    """Order-line inserts joined to their header insert (inner) within `bound_seconds` either way,
    and to activity and coupon inserts (left) within the same bound.

    One row per match; the keyed (upsert) view is `latest_line_rows`.
    """
    ins = changes.filter(F.col("type") == "insert")
    lines = ins.filter(F.col("source_table") == "order_detail").select(*fields(LINE_COLUMNS), "ts", "msg_offset")
    head = ins.filter(F.col("source_table") == "order_info").select(
        F.col("data")["id"].alias("h_order_id"), *fields(["user_id", "province_id"]), F.col("ts").alias("h_ts"))
    act = ins.filter(F.col("source_table") == "order_detail_activity").select(
        F.col("data")["order_detail_id"].alias("a_id"), *fields(["activity_id", "activity_rule_id"]),
        F.col("ts").alias("a_ts"))
    cpn = ins.filter(F.col("source_table") == "order_detail_coupon").select(
        F.col("data")["order_detail_id"].alias("c_id"), field("coupon_id"), F.col("ts").alias("c_ts"))
    b = bound_seconds
    near = lambda other: F.col(other).between(F.col("ts") - b, F.col("ts") + b)
    j = (lines.join(head, (F.col("order_id") == F.col("h_order_id")) & near("h_ts"), "inner")
         .join(act, (F.col("id") == F.col("a_id")) & near("a_ts"), "left")
         .join(cpn, (F.col("id") == F.col("c_id")) & near("c_ts"), "left"))
    return j.select(*LINE_COLUMNS, "user_id", "province_id", "activity_id", "activity_rule_id", "coupon_id", "ts",
                    "msg_offset")


def latest_line_rows(rows: DataFrame) -> DataFrame:
    """The keyed view of order-line rows: the latest row per line id wins."""
    cols = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.max_by(F.struct(*cols), F.struct("ts", "msg_offset")).alias("r")).select(
        "id", *[F.col(f"r.{c}").alias(c) for c in cols])


def payment_rows(changes: DataFrame) -> DataFrame:
    """Payments turning successful: p_order_id, payment_type_code, callback_time, p_ts."""
    return payment_successes(changes).select(
        F.col("data")["order_id"].alias("p_order_id"), F.col("data")["payment_type"].alias("payment_type_code"),
        F.col("data")["callback_time"].alias("callback_time"), F.col("ts").alias("p_ts"))


def paid_line_rows(joined: DataFrame, dic: DataFrame, *more: str) -> DataFrame:
    """The columns of paid order lines, from payments joined to lines, with the payment type's name."""
    names = dic.select(F.col("dic_code").alias("payment_type_code"), F.col("dic_name").alias("payment_type_name"))
    zero = F.lit(0).cast(MONEY)
    return joined.join(names, "payment_type_code", "left").select(
        F.col("id").alias("order_detail_id"), "order_id", "user_id", "sku_id", "sku_name", "province_id",
        "activity_id", "activity_rule_id", "coupon_id", "payment_type_code", "payment_type_name", "callback_time",
        "sku_num", original_amount().alias("split_original_amount"),
        F.coalesce("split_activity_amount", zero).alias("split_activity_amount"),
        F.coalesce("split_coupon_amount", zero).alias("split_coupon_amount"),
        F.coalesce("split_total_amount", zero).alias("split_payment_amount"), F.col("p_ts").alias("ts"), *more)


def payment_success_rows(changes: DataFrame, lines: DataFrame, dic: DataFrame, before_seconds: int = 900,
                         after_seconds: int = 5) -> DataFrame:
    """Order lines of payments turning successful, lines timed in [pay - before, pay + after]."""
    pays = payment_rows(changes)
    near = lines["ts"].between(F.col("p_ts") - before_seconds, F.col("p_ts") + after_seconds)
    return paid_line_rows(pays.join(lines, (lines["order_id"] == pays["p_order_id"]) & near), dic)


def cancelled_line_rows(changes: DataFrame, lines: DataFrame, before_seconds: int = 1805) -> DataFrame:
    """Order lines whose order was cancelled up to `before_seconds` after them; of several cancellations the latest counts.

    A cancellation is an update that sets the order's status, so later updates of a cancelled order give nothing.
    """
    old = F.coalesce(F.col("old"), F.create_map().cast("map<string,string>"))
    cancelled = changes.filter(
        (F.col("source_table") == "order_info") & (F.col("type") == "update") & F.map_contains_key(old, F.lit("order_status"))
        & (F.col("data")["order_status"] == ORDER_CANCELLED)
    ).select(F.col("data")["id"].alias("order_id"), F.col("data")["operate_time"].alias("cancel_time"), F.col("ts").alias("cancel_ts"),
             F.col("msg_offset").alias("cancel_offset"))
    joined = cancelled.join(lines, "order_id").filter(F.col("ts").between(F.col("cancel_ts") - before_seconds, F.col("cancel_ts")))
    copied = ["order_id", "user_id", "province_id", "sku_id", "sku_name", "activity_id", "activity_rule_id", "coupon_id", "sku_num",
              "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount", "cancel_time"]
    last = F.max_by(F.struct(*copied, F.col("cancel_ts").alias("ts")), F.struct("cancel_ts", "cancel_offset"))
    return joined.groupBy("id").agg(last.alias("last")).select("id", "last.*")


def refund_rows(changes: DataFrame) -> DataFrame:
    """Refund requests by id as they were sent last, with the province of the refunded order, however old that is."""
    asked = changes.filter((F.col("source_table") == "order_refund_info") & (F.col("type") == "insert")
                           & F.col("data")["id"].isNotNull())
    copied = ["order_id", "user_id", "sku_id", "refund_type", "refund_num", "refund_amount", "refund_reason_type", "refund_reason_txt",
              "create_time"]
    refunds = latest_by_key(asked.select(*fields(["id", *copied]), "ts", "msg_offset", F.col("ts").alias("asked")), ["id"], [*copied, "asked"])
    placed = changes.filter((F.col("source_table") == "order_info") & F.col("type").isin("insert", "bootstrap-insert"))
    headers = latest_by_key(placed.select(F.col("data")["id"].alias("order_id"), field("province_id"), "ts", "msg_offset"),
                            ["order_id"], ["province_id"])
    return refunds.join(headers, "order_id", "left").select(
        "id", "order_id", "user_id", "sku_id", "province_id", *copied[3:], F.col("asked").alias("ts"))


def first_cart_add_flags(cart_rows: DataFrame) -> DataFrame:
    """Each user's first cart addition of every UTC+8 day is_first = 1 (by ts, then msg_offset)."""
    rows = cart_rows.filter(F.col("user_id").isNotNull()).select(
        "msg_offset", "user_id", "ts", local_date_of_seconds("ts").alias("day"))
    return first_of_day(rows, ["user_id"], "day", ["ts", "msg_offset"]).select("msg_offset", "user_id", "ts",
                                                                              "is_first")


def line_amounts() -> dict:
    """The four amounts of an order line, by name."""
    return {
        "original": (F.col("sku_num") * F.col("order_price")).cast(MONEY),
        "activity": F.col("split_activity_amount"),
        "coupon": F.col("split_coupon_amount"),
        "total": F.col("split_total_amount"),
    }


def line_revision_deltas(line_changes: DataFrame) -> DataFrame:
    """Amount deltas of order-line messages so each line's amounts add up once."""
    return revision_deltas(line_changes, "id", line_amounts()).select(
        "msg_offset", "id", "ts", "original_delta", "activity_delta", "coupon_delta", "total_delta")


def order_line_changes(db_topic: DataFrame) -> DataFrame:
    """order_detail insert changes with typed line fields, repeated deliveries kept."""
    ch = shop_changes(db_topic, tables=["order_detail"], types=["insert"], dedupe=False)
    return ch.select("msg_offset", "ts", *fields(LINE_COLUMNS))
