"""Fact tables of the warehouse, built from the change feed, the log and dumps.

Daily mode builds the facts of given change days (a change's day is the
UTC+8 date of its `ts`); several days are built in one pass, matching rows
within the same day, so a 30-day window costs one scan and not thirty.
Initial mode reads the `bootstrap-insert` rows of the initial dump and dates
each row by its own business time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.jsontext import is_integer_text
from shopflow.functions.timecols import add_days, date_text, local_date_of_seconds, local_time_of_millis, \
    local_time_of_seconds
from shopflow.settings import MONEY, OPEN_END, ORDER_RECEIVED, PAYMENT_SUCCESS
from shopflow.sources.behaviorlog import is_blank, page_views
from shopflow.sources.changefeed import field, fields, shop_changes
from shopflow.sources.dumps import dump_table

DAILY, INITIAL = "daily", "initial"
ORDER_TABLES = ["order_detail", "order_info", "order_detail_activity", "order_detail_coupon"]


def latest_by_key(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Latest row per key by (ts, msg_offset), as an aggregate.

    `max_by` is a partial aggregate, so a key holding a large share of the
    rows is reduced on the map side before the shuffle.
    """
    order = F.struct("ts", "msg_offset")
    packed = F.max_by(F.struct(*cols), order).alias("_v")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def _mode_types(mode: str) -> list[str]:
    if mode not in (DAILY, INITIAL):
        raise ValueError(f"mode must be {DAILY!r} or {INITIAL!r}")
    return ["insert"] if mode == DAILY else ["bootstrap-insert"]


# ---------------------------------------------------------------- cart additions

def cart_additions(changes: DataFrame) -> DataFrame:
    """Cart additions under the daily rule, on already filtered cart_info changes.

    An insert adds its sku_num. An update adds data.sku_num - old.sku_num when
    `old` holds sku_num, both are integers and the quantity rose. Adds column
    `added` and keeps the change columns.
    """
    new, old = F.col("data")["sku_num"], F.col("old")["sku_num"]
    rose = (
        (F.col("type") == "update")
        & F.map_contains_key(F.coalesce(F.col("old"), F.create_map().cast("map<string,string>")), F.lit("sku_num"))
        & is_integer_text(new) & is_integer_text(old)
        & (new.cast("bigint") > old.cast("bigint"))
    )
    added = (
        F.when(F.col("type") == "insert", field("sku_num"))
        .when(rose, new.cast("bigint") - old.cast("bigint"))
    )
    return (
        changes.filter((F.col("type") == "insert") | rose)
        .withColumn("added", added)
    )


def fact_cart_add(db_topic: DataFrame, days: list[str] | None = None, mode: str = DAILY) -> DataFrame:
    """Cart additions: new cart rows and quantity increases, with the added quantity."""
    if mode == DAILY:
        ch = shop_changes(db_topic, tables=["cart_info"], types=["insert", "update"], days=days)
        return cart_additions(ch).select(
            *fields(["id", "user_id", "sku_id"]),
            local_date_of_seconds("ts").alias("date_id"),
            local_time_of_seconds("ts").alias("create_time"),
            F.col("added").alias("sku_num"),
            F.col("dt"),
        )
    ch = shop_changes(db_topic, tables=["cart_info"], types=_mode_types(mode))
    ct = F.col("data")["create_time"]
    return ch.select(
        *fields(["id", "user_id", "sku_id"]), date_text(ct).alias("date_id"), ct.alias("create_time"),
        field("sku_num"), date_text(ct).alias("dt"),
    )


# ---------------------------------------------------------------- order lines

def _order_parts(db_topic: DataFrame, days: list[str] | None, mode: str, tables=ORDER_TABLES):
    ch = shop_changes(db_topic, tables=tables, types=_mode_types(mode), days=days if mode == DAILY else None)
    return {t: ch.filter(F.col("source_table") == t) for t in tables}


def _enrich_lines(lines: DataFrame, parts: dict, day_keyed: bool) -> DataFrame:
    """Attach header (user, province), activity and coupon to order lines."""
    k = ["dt"] if day_keyed else []
    header = latest_by_key(
        parts["order_info"].select(F.col("data")["id"].alias("order_id"), *fields(["user_id", "province_id"]),
                                   "ts", "msg_offset", *k),
        ["order_id", *k], ["user_id", "province_id"])
    act = latest_by_key(
        parts["order_detail_activity"].select(F.col("data")["order_detail_id"].alias("id"),
                                              *fields(["activity_id", "activity_rule_id"]), "ts", "msg_offset", *k),
        ["id", *k], ["activity_id", "activity_rule_id"])
    cpn = latest_by_key(
        parts["order_detail_coupon"].select(F.col("data")["order_detail_id"].alias("id"), field("coupon_id"),
                                            "ts", "msg_offset", *k),
        ["id", *k], ["coupon_id"])
    return (
        lines.join(header, ["order_id", *k], "left")
        .join(act, ["id", *k], "left")
        .join(cpn, ["id", *k], "left")
    )


def _line_rows(parts: dict) -> DataFrame:
    return parts["order_detail"].select(
        *fields(["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
                 "split_total_amount", "split_activity_amount", "split_coupon_amount"]),
        "ts", "msg_offset", "dt")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(MONEY))


def original_amount() -> Column:
    return (F.col("sku_num") * F.col("order_price")).cast(MONEY)


def fact_order_detail(db_topic: DataFrame, days: list[str] | None = None, mode: str = DAILY) -> DataFrame:
    """One row per order line placed on the given days (daily) or in the initial dump."""
    parts = _order_parts(db_topic, days, mode)
    lines = _line_rows(parts)
    if mode == INITIAL:
        lines = lines.drop("dt")
    out = _enrich_lines(lines, parts, day_keyed=(mode == DAILY))
    dt = F.col("dt") if mode == DAILY else date_text("create_time")
    return out.select(
        "id", "order_id", "user_id", "sku_id", "province_id", "activity_id", "activity_rule_id", "coupon_id",
        date_text("create_time").alias("date_id"), "create_time", "sku_num",
        original_amount().alias("split_original_amount"),
        _zero("split_activity_amount").alias("split_activity_amount"),
        _zero("split_coupon_amount").alias("split_coupon_amount"),
        "split_total_amount", dt.alias("dt"),
    )


# ---------------------------------------------------------------- payments

def payment_successes(changes: DataFrame) -> DataFrame:
    """payment_info updates that set payment_status to paid."""
    old = F.coalesce(F.col("old"), F.create_map().cast("map<string,string>"))
    return changes.filter(
        (F.col("source_table") == "payment_info") & (F.col("type") == "update")
        & F.map_contains_key(old, F.lit("payment_status"))
        & (F.col("data")["payment_status"] == PAYMENT_SUCCESS)
    )


def fact_payment(db_topic: DataFrame, db_dumps: DataFrame, day: str, mode: str = DAILY,
                 dic_day: str | None = None) -> DataFrame:
    """Order lines of orders whose payment succeeded on `day`, with the line's share.

    Lines, headers, activities and coupons are looked up among insert changes
    of `day` and the day before, so an order placed just before midnight and
    paid after it is found.
    """
    dic = dump_table(db_dumps, "base_dic", dic_day or day).select(
        F.col("dic_code").alias("payment_type"), F.col("dic_name").alias("payment_type_name"))
    if mode == DAILY:
        window = [add_days(day, -1), day]
        pays_ch = shop_changes(db_topic, tables=["payment_info"], types=["update"], days=[day])
        pays = payment_successes(pays_ch)
        parts = _order_parts(db_topic, window, DAILY)
    else:
        boot = shop_changes(db_topic, tables=["payment_info"], types=["bootstrap-insert"])
        pays = boot.filter(F.col("data")["payment_status"] == PAYMENT_SUCCESS)
        parts = _order_parts(db_topic, None, INITIAL)
    pay = latest_by_key(
        pays.select(field("order_id"), field("payment_type"), field("callback_time"), "ts", "msg_offset"),
        ["order_id"], ["payment_type", "callback_time"])
    lines = _line_rows(parts).drop("dt")
    stripped = {t: (p.drop("dt") if t != "order_detail" else p) for t, p in parts.items()}
    enriched = _enrich_lines(pay.join(lines, "order_id", "inner"), stripped, day_keyed=False)
    dt = F.lit(day) if mode == DAILY else date_text("callback_time")
    return (
        enriched.join(dic, "payment_type", "left")
        .select(
            "id", "order_id", "user_id", "sku_id", "province_id", "activity_id", "activity_rule_id", "coupon_id",
            F.col("payment_type").alias("payment_type_code"), "payment_type_name",
            date_text("callback_time").alias("date_id"), "callback_time", "sku_num",
            original_amount().alias("split_original_amount"),
            _zero("split_activity_amount").alias("split_activity_amount"),
            _zero("split_coupon_amount").alias("split_coupon_amount"),
            _zero("split_total_amount").alias("split_payment_amount"),
            dt.alias("dt"),
        )
    )


# ---------------------------------------------------------------- cart snapshot

def fact_cart_snapshot(db_dumps: DataFrame, day: str) -> DataFrame:
    """Cart rows of the day's dump not yet turned into an order."""
    return (
        dump_table(db_dumps, "cart_info", day)
        .filter(F.col("is_ordered") == "0")
        .select("id", "user_id", "sku_id", "sku_name", "sku_num", "dt")
    )


# ---------------------------------------------------------------- trade flow

FLOW_COLUMNS = ["id", "user_id", "province_id", "order_date_id", "order_time", "payment_date_id", "payment_time",
                "finish_date_id", "finish_time", "order_original_amount", "order_activity_amount",
                "order_coupon_amount", "order_total_amount", "payment_amount", "dt"]


def _flow_events(db_topic: DataFrame, load_day: str, last_day: str):
    """Orders, payment successes and finishes as the daily merges would see them.

    The initial build reads the dump's bootstrap rows (dated load_day); each
    later day up to last_day contributes its own changes.
    """
    ch = shop_changes(db_topic, tables=["order_info", "payment_info", "order_status_log"])
    ch = ch.filter(((F.col("type") == "bootstrap-insert"))
                   | ((F.col("dt") > load_day) & (F.col("dt") <= last_day)))
    step = F.when(F.col("type") == "bootstrap-insert", F.lit(load_day)).otherwise(F.col("dt"))
    ch = ch.withColumn("step", step)
    orders = latest_by_key(
        ch.filter((F.col("source_table") == "order_info") & F.col("type").isin("insert", "bootstrap-insert"))
        .select(F.col("data")["id"].alias("id"),
                *fields(["user_id", "province_id", "create_time", "original_total_amount",
                         "activity_reduce_amount", "coupon_reduce_amount", "total_amount"]),
                "step", "ts", "msg_offset"),
        ["id"], ["user_id", "province_id", "create_time", "original_total_amount", "activity_reduce_amount",
                 "coupon_reduce_amount", "total_amount", "step"])
    pay_rows = ch.filter(F.col("source_table") == "payment_info")
    pays = (
        payment_successes(pay_rows)
        .unionByName(pay_rows.filter((F.col("type") == "bootstrap-insert")
                                     & (F.col("data")["payment_status"] == PAYMENT_SUCCESS)))
        .select(field("order_id"), F.col("data")["callback_time"].alias("payment_time"),
                F.col("data")["total_amount"].try_cast(MONEY).alias("payment_amount"), "step", "ts", "msg_offset")
    )
    finishes = (
        ch.filter((F.col("source_table") == "order_status_log")
                  & F.col("type").isin("insert", "bootstrap-insert")
                  & (F.col("data")["order_status"] == ORDER_RECEIVED))
        .select(field("order_id"), F.col("data")["create_time"].alias("finish_time"), "step", "ts", "msg_offset")
    )
    return orders, pays, finishes


def fact_trade_flow(db_topic: DataFrame, load_day: str, last_day: str) -> DataFrame:
    """Accumulating snapshot of orders after the initial build and every daily merge up to last_day.

    An order takes milestones from the day it is placed until the day it
    finishes: the first finish moves it out of the open partition, and a
    later payment success replaces an earlier one. Computed in one pass with
    partial aggregates keyed by order id instead of thirty day-by-day merges.
    """
    orders, pays, finishes = _flow_events(db_topic, load_day, last_day)
    o = orders.select(F.col("id").alias("order_id"), F.col("step").alias("o_step"))
    fin = (
        finishes.join(o, "order_id").filter(F.col("step") >= F.col("o_step"))
        .groupBy("order_id")
        .agg(F.min_by(F.struct("finish_time", "step"), F.struct("step", -F.col("ts"), -F.col("msg_offset"))).alias("_f"))
        .select("order_id", F.col("_f.finish_time").alias("finish_time"), F.col("_f.step").alias("f_step"))
    )
    pay = (
        pays.join(o, "order_id").join(fin.select("order_id", "f_step"), "order_id", "left")
        .filter((F.col("step") >= F.col("o_step"))
                & (F.col("f_step").isNull() | (F.col("step") <= F.col("f_step"))))
        .groupBy("order_id")
        .agg(F.max_by(F.struct("payment_time", "payment_amount"), F.struct("step", "ts", "msg_offset")).alias("_p"))
        .select("order_id", F.col("_p.payment_time").alias("payment_time"),
                F.col("_p.payment_amount").alias("payment_amount"))
    )
    return trade_flow_rows(orders.withColumnRenamed("id", "order_id").join(pay, "order_id", "left")
                           .join(fin.drop("f_step"), "order_id", "left"))


def trade_flow_rows(df: DataFrame) -> DataFrame:
    """Output columns of the trade flow from an order row with its milestones."""
    return df.select(
        F.col("order_id").alias("id"), "user_id", "province_id",
        date_text("create_time").alias("order_date_id"), F.col("create_time").alias("order_time"),
        date_text("payment_time").alias("payment_date_id"), "payment_time",
        date_text("finish_time").alias("finish_date_id"), "finish_time",
        F.col("original_total_amount").alias("order_original_amount"),
        F.col("activity_reduce_amount").alias("order_activity_amount"),
        F.col("coupon_reduce_amount").alias("order_coupon_amount"),
        F.col("total_amount").alias("order_total_amount"), "payment_amount",
        F.coalesce(date_text("finish_time"), F.lit(OPEN_END)).alias("dt"),
    )


# ---------------------------------------------------------------- coupons, favourites

def fact_coupon_used(db_topic: DataFrame, days: list[str] | None = None, mode: str = DAILY,
                     require_changed: bool = False) -> DataFrame:
    """Coupon uses: coupon rows that gained a used time, dated by it."""
    if mode == DAILY:
        ch = shop_changes(db_topic, tables=["coupon_use"], types=["update"], days=days)
        if require_changed:
            old = F.coalesce(F.col("old"), F.create_map().cast("map<string,string>"))
            ch = ch.filter(F.map_contains_key(old, F.lit("used_time")))
    else:
        ch = shop_changes(db_topic, tables=["coupon_use"], types=_mode_types(mode))
    used = F.col("data")["used_time"]
    return ch.filter(used.isNotNull()).select(
        *fields(["id", "coupon_id", "user_id", "order_id"]), date_text(used).alias("date_id"),
        used.alias("payment_time"), date_text(used).alias("dt"))


def fact_favor_add(db_topic: DataFrame, days: list[str] | None = None, mode: str = DAILY) -> DataFrame:
    """New favourites."""
    ch = shop_changes(db_topic, tables=["favor_info"], types=_mode_types(mode),
                      days=days if mode == DAILY else None)
    ct = F.col("data")["create_time"]
    dt = F.col("dt") if mode == DAILY else date_text(ct)
    return ch.select(*fields(["id", "user_id", "sku_id"]), date_text(ct).alias("date_id"),
                     ct.alias("create_time"), dt.alias("dt"))


# ---------------------------------------------------------------- log facts

def fact_page_view(log_topic: DataFrame, days: list[str]) -> DataFrame:
    """Page views flattened into 20 columns with local view time (is_new copied as sent)."""
    return page_view_rows(log_topic, days).drop("ts", "msg_offset")


def page_view_rows(log_topic: DataFrame, days: list[str]) -> DataFrame:
    """fact_page_view columns plus ts and msg_offset for ordering."""
    return page_views(log_topic, days).select(
        F.col("common.ar").alias("province_id"), F.col("common.ba").alias("brand"),
        F.col("common.ch").alias("channel"), F.col("common.is_new").alias("is_new"),
        F.col("common.md").alias("model"), F.col("common.mid").alias("mid_id"),
        F.col("common.os").alias("operate_system"), F.col("common.uid").alias("user_id"),
        F.col("common.vc").alias("version_code"), F.col("page.item").alias("page_item"),
        F.col("page.item_type").alias("page_item_type"), F.col("page.last_page_id").alias("last_page_id"),
        F.col("page.page_id").alias("page_id"), F.col("page.from_pos_id").alias("from_pos_id"),
        F.col("page.from_pos_seq").alias("from_pos_seq"), F.col("page.refer_id").alias("refer_id"),
        F.col("dt").alias("date_id"), local_time_of_millis("ts").alias("view_time"),
        F.col("common.sid").alias("session_id"), F.col("page.during_time").try_cast("bigint").alias("during_time"),
        "dt", "ts", "msg_offset",
    )


DEVICE_COLUMNS = [("ch", "channel"), ("ar", "province_id"), ("vc", "version_code"), ("mid", "mid_id"),
                  ("ba", "brand"), ("md", "model"), ("os", "operate_system")]


def fact_register(db_topic: DataFrame, log_topic: DataFrame, days: list[str] | None = None,
                  mode: str = DAILY) -> DataFrame:
    """New users with device and channel from their earliest register page view that day."""
    ch = shop_changes(db_topic, tables=["user_info"], types=_mode_types(mode),
                      days=days if mode == DAILY else None)
    users = ch.select(F.col("data")["id"].alias("user_id"), F.col("data")["create_time"].alias("create_time"),
                      F.col("dt"))
    if mode == INITIAL:
        users = users.withColumn("dt", date_text("create_time"))
    views = page_views(log_topic, days if mode == DAILY else None).filter(
        (F.col("page.page_id") == "register") & F.col("common.uid").isNotNull())
    first = views.groupBy(F.col("common.uid").alias("user_id"), "dt").agg(
        F.min_by(F.struct(*[F.col(f"common.{a}").alias(b) for a, b in DEVICE_COLUMNS]),
                 F.struct("ts", "msg_offset")).alias("_d"))
    return (
        users.join(first, ["user_id", "dt"], "left")
        .select("user_id", date_text("create_time").alias("date_id"), "create_time",
                *[F.col(f"_d.{b}").alias(b) for _, b in DEVICE_COLUMNS], "dt")
    )


def fact_login(log_topic: DataFrame, days: list[str]) -> DataFrame:
    """Logins: the first page view carrying a user id in each session of the day.

    The earliest view per (session, day) is found with `min_by`, a partial
    aggregate, so a session holding many views is reduced map-side.
    """
    views = page_views(log_topic, days).filter(~is_blank(F.col("common.uid")))
    first = views.groupBy(F.col("common.sid").alias("session_id"), "dt").agg(
        F.min_by(F.struct("ts", "common"), F.struct("ts", "msg_offset")).alias("_v"))
    return first.select(
        "session_id", F.col("_v.common.uid").alias("user_id"), F.col("dt").alias("date_id"),
        local_time_of_millis("_v.ts").alias("login_time"),
        *[F.col(f"_v.common.{a}").alias(b) for a, b in DEVICE_COLUMNS], "dt")
