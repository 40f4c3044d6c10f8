"""Typed access to the shop database's change feed.

Each message's payload is one JSON envelope {database, table, type, ts
(epoch seconds), xid, commit, data, old}. `data` and `old` are read as maps
from column name to the exact JSON text of the value (`12.50` stays
`12.50`, JSON 7 becomes `7`, null stays null); typed columns are then cast
from that text, so money is exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.jsontext import quote_member_numbers
from shopflow.functions.timecols import local_date_of_seconds
from shopflow.settings import CHANGE_TYPES, MONEY, SHOP_DATABASE

ENVELOPE_SCHEMA = (
    "database string, `table` string, type string, ts bigint, "
    "data map<string,string>, old map<string,string>"
)

# Columns of the change feed's business tables, in the shop database's order.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "user_info": ("id", "login_name", "nick_name", "passwd", "name", "phone_num", "email", "head_img",
                  "user_level", "birthday", "gender", "create_time", "operate_time", "status"),
    "cart_info": ("id", "user_id", "sku_id", "cart_price", "sku_num", "img_url", "sku_name", "is_checked",
                  "create_time", "operate_time", "is_ordered", "order_time"),
    "favor_info": ("id", "user_id", "sku_id", "spu_id", "is_cancel", "create_time", "operate_time"),
    "coupon_use": ("id", "coupon_id", "user_id", "order_id", "coupon_status", "get_time", "using_time",
                   "used_time", "expire_time", "create_time", "operate_time"),
    "order_info": ("id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id",
                   "payment_way", "delivery_address", "order_comment", "out_trade_no", "trade_body",
                   "create_time", "operate_time", "expire_time", "process_status", "tracking_no",
                   "parent_order_id", "img_url", "province_id", "activity_reduce_amount",
                   "coupon_reduce_amount", "original_total_amount", "freight_fee", "freight_fee_reduce",
                   "refundable_time"),
    "order_detail": ("id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num",
                     "create_time", "source_type", "source_id", "split_total_amount",
                     "split_activity_amount", "split_coupon_amount", "operate_time"),
    "order_detail_activity": ("id", "order_id", "order_detail_id", "activity_id", "activity_rule_id",
                              "sku_id", "create_time", "operate_time"),
    "order_detail_coupon": ("id", "order_id", "order_detail_id", "coupon_id", "coupon_use_id", "sku_id",
                            "create_time", "operate_time"),
    "payment_info": ("id", "out_trade_no", "order_id", "user_id", "payment_type", "trade_no",
                     "total_amount", "subject", "payment_status", "create_time", "callback_time",
                     "callback_content", "operate_time"),
    "order_status_log": ("id", "order_id", "order_status", "create_time", "operate_time"),
    "comment_info": ("id", "user_id", "nick_name", "head_img", "sku_id", "spu_id", "order_id", "appraise",
                     "comment_txt", "create_time", "operate_time"),
}

# Types of typed columns; every other column is a string.
COLUMN_TYPES: dict[str, str] = {
    "cart_price": MONEY, "order_price": MONEY, "total_amount": MONEY, "split_total_amount": MONEY,
    "split_activity_amount": MONEY, "split_coupon_amount": MONEY, "activity_reduce_amount": MONEY,
    "coupon_reduce_amount": MONEY, "original_total_amount": MONEY, "freight_fee": MONEY,
    "freight_fee_reduce": MONEY, "price": MONEY, "weight": MONEY, "condition_amount": MONEY,
    "benefit_amount": MONEY, "benefit_discount": MONEY, "refund_amount": MONEY,
    "sku_num": "bigint", "condition_num": "bigint", "limit_num": "bigint", "taken_count": "bigint", "refund_num": "bigint",
}


def parse_change_feed(db_topic: DataFrame) -> DataFrame:
    """All messages with their envelope parsed (nothing dropped, nothing deduplicated).

    Columns: msg_offset, payload, database, source_table, type, ts, data, old, dt.
    Unparseable payloads give null envelope fields.
    """
    env = F.from_json(quote_member_numbers(F.col("payload")), ENVELOPE_SCHEMA)
    return (
        db_topic.select("msg_offset", "payload", env.alias("e"))
        .select(
            "msg_offset",
            "payload",
            F.col("e.database").alias("database"),
            F.col("e.table").alias("source_table"),
            F.col("e.type").alias("type"),
            F.col("e.ts").alias("ts"),
            F.col("e.data").alias("data"),
            F.col("e.old").alias("old"),
        )
        .withColumn("dt", local_date_of_seconds("ts"))
    )


def mentioning(payload: Column, tables: Iterable[str]) -> Column:
    """Whether a message may concern one of the tables, told from its text.

    Searching a text is far cheaper than parsing it. Texts with escaped characters may spell a name in other ways, so they pass.
    """
    found = F.contains(payload, F.lit("\\u"))
    for table in tables:
        found = F.contains(payload, F.lit(f'"{table}"')) | found
    return found


def shop_changes(
    db_topic: DataFrame,
    tables: Iterable[str] | None = None,
    types: Iterable[str] | None = CHANGE_TYPES,
    days: Iterable[str] | None = None,
    dedupe: bool = True,
    database: str = SHOP_DATABASE,
) -> DataFrame:
    """Row changes of the shop database, filtered before any shuffle.

    Messages that don't mention the tables are not parsed. A light read of four envelope fields filters by database, table, change
    type and change day (UTC+8 date of `ts`). Identical payloads then count
    once, keeping the earliest delivery, so ordering by (ts, msg_offset) is
    deterministic. The shuffle of that step carries only the raw payload and
    its offset, and only the surviving messages are fully parsed.
    """
    env = F.from_json(F.col("payload"), "database string, `table` string, type string, ts bigint")
    if tables is not None:
        tables = list(tables)
        db_topic = db_topic.filter(mentioning(F.col("payload"), tables))
    # Changes that landed by table and day: folders of other tables and days are not read.
    if tables is not None and "source_table" in db_topic.columns:
        db_topic = db_topic.filter(F.col("source_table").isin(tables))
    if days is not None and "dt" in db_topic.columns:
        db_topic = db_topic.filter(F.col("dt").isin(list(days)))
    pre = db_topic.select("msg_offset", "payload", env.alias("e")).filter(
        (F.col("e.database") == database) & F.col("e.ts").isNotNull())
    if tables is not None:
        pre = pre.filter(F.col("e.table").isin(list(tables)))
    if types is not None:
        pre = pre.filter(F.col("e.type").isin(list(types)))
    if days is not None:
        pre = pre.filter(local_date_of_seconds("e.ts").isin(list(days)))
    raw = pre.select("msg_offset", "payload")
    if dedupe:
        raw = dedupe_payloads(raw)
    known = tables is not None and all(t in TABLE_COLUMNS for t in tables)
    return parse_typed_changes(raw, list(tables)) if known else parse_change_feed(raw)


def typed_data_schema(tables: list[str]) -> str:
    """Struct type holding every data column of the given tables, typed."""
    seen: dict[str, str] = {}
    for t in tables:
        for c in TABLE_COLUMNS[t]:
            seen.setdefault(c, COLUMN_TYPES.get(c, "string"))
    return "struct<" + ",".join(f"`{c}`:{k}" for c, k in seen.items()) + ">"


def parse_typed_changes(raw: DataFrame, tables: list[str]) -> DataFrame:
    """Parse changes of known tables with `data` as a typed struct.

    Decimal fields are read exactly from the JSON number, ids and codes keep
    their text; `old` is a map used for key presence and integer values.
    This skips the number-quoting pass, so it is the cheaper parse for jobs
    that need typed values rather than the exact text of every member.
    """
    schema = (f"database string, `table` string, type string, ts bigint, data {typed_data_schema(tables)}, "
              "old map<string,string>")
    env = F.from_json(F.col("payload"), schema)
    return (
        raw.select("msg_offset", "payload", env.alias("e"))
        .select("msg_offset", "payload", F.col("e.database").alias("database"),
                F.col("e.table").alias("source_table"), F.col("e.type").alias("type"), F.col("e.ts").alias("ts"),
                F.col("e.data").alias("data"), F.col("e.old").alias("old"))
        .withColumn("dt", local_date_of_seconds("ts"))
    )


def dedupe_payloads(df: DataFrame) -> DataFrame:
    """One row per distinct payload with the earliest msg_offset (other columns dropped).

    A duplicated payload is delivered at most a handful of times, so no
    group is large; the aggregate is partial on the map side.
    """
    return df.groupBy("payload").agg(F.min("msg_offset").alias("msg_offset")).select("msg_offset", "payload")


def field(name: str, source: str = "data") -> Column:
    """Typed value of one data (or old) column, cast from its exact text."""
    raw = F.col(source)[name]
    kind = COLUMN_TYPES.get(name)
    return (raw.try_cast(kind) if kind else raw).alias(name)


def fields(names: Iterable[str], source: str = "data") -> list[Column]:
    return [field(n, source) for n in names]


def table_columns(table: str) -> list[Column]:
    """All typed data columns of a business table, in table order."""
    return fields(TABLE_COLUMNS[table])
