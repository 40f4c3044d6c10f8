"""Typed scans of the daily tab-separated table dumps.

A dump line holds one row's fields separated by tab characters, with no
quoting or escaping; an empty field is null. A line whose field count
differs from the table's column list is malformed and is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.settings import MONEY

# Column lists of the exported tables, in field order.
DUMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "activity_info": ("id", "activity_name", "activity_type", "activity_desc", "start_time", "end_time",
                      "create_time", "operate_time"),
    "activity_rule": ("id", "activity_id", "activity_type", "condition_amount", "condition_num",
                      "benefit_amount", "benefit_discount", "benefit_level", "create_time", "operate_time"),
    "base_category1": ("id", "name", "create_time", "operate_time"),
    "base_category2": ("id", "name", "category1_id", "create_time", "operate_time"),
    "base_category3": ("id", "name", "category2_id", "create_time", "operate_time"),
    "base_dic": ("dic_code", "dic_name", "parent_code", "create_time", "operate_time"),
    "base_province": ("id", "name", "region_id", "area_code", "iso_code", "iso_3166_2", "create_time",
                      "operate_time"),
    "base_region": ("id", "region_name", "create_time", "operate_time"),
    "base_trademark": ("id", "tm_name", "logo_url", "create_time", "operate_time"),
    "cart_info": ("id", "user_id", "sku_id", "cart_price", "sku_num", "img_url", "sku_name", "is_checked",
                  "create_time", "operate_time", "is_ordered", "order_time"),
    "coupon_info": ("id", "coupon_name", "coupon_type", "condition_amount", "condition_num", "activity_id",
                    "benefit_amount", "benefit_discount", "create_time", "range_type", "limit_num",
                    "taken_count", "start_time", "end_time", "operate_time", "expire_time", "range_desc"),
    "promotion_pos": ("id", "pos_location", "pos_type", "promotion_type", "create_time", "operate_time"),
    "promotion_refer": ("id", "refer_name", "create_time", "operate_time"),
    "sku_attr_value": ("id", "attr_id", "value_id", "sku_id", "attr_name", "value_name", "create_time",
                       "operate_time"),
    "sku_info": ("id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "category3_id",
                 "sku_default_img", "is_sale", "create_time", "operate_time"),
    "sku_sale_attr_value": ("id", "sku_id", "spu_id", "sale_attr_value_id", "sale_attr_id", "sale_attr_name",
                            "sale_attr_value_name", "create_time", "operate_time"),
    "spu_info": ("id", "spu_name", "description", "category3_id", "tm_id", "create_time", "operate_time"),
}

# Typed columns per table; all other fields are strings kept exactly.
DUMP_TYPES: dict[str, dict[str, str]] = {
    "sku_info": {"price": MONEY, "weight": MONEY},
    "cart_info": {"cart_price": MONEY, "sku_num": "bigint"},
    "coupon_info": {"condition_amount": MONEY, "condition_num": "bigint", "benefit_amount": MONEY,
                    "benefit_discount": MONEY, "limit_num": "bigint", "taken_count": "bigint"},
    "activity_rule": {"condition_amount": MONEY, "condition_num": "bigint", "benefit_amount": MONEY,
                      "benefit_discount": MONEY},
}


def _lines(db_dumps: DataFrame, table: str, day: str) -> DataFrame:
    return db_dumps.filter((F.col("source_table") == table) & (F.col("dt") == day))


def _split(table: str):
    return F.split(F.col("line"), "\t", -1)


def read_snapshot(db_dumps: DataFrame, table: str, day: str) -> DataFrame:
    """Valid lines of one table's dump of one day as typed rows (repeats kept), plus dt."""
    cols = DUMP_COLUMNS[table]
    types = DUMP_TYPES.get(table, {})
    parts = _split(table)
    out = []
    for i, name in enumerate(cols):
        v = F.nullif(parts.getItem(i), F.lit(""))
        out.append((v.try_cast(types[name]) if name in types else v).alias(name))
    return (
        _lines(db_dumps, table, day)
        .select(F.col("line"), F.size(parts).alias("_n"))
        .filter(F.col("_n") == len(cols))
        .select(*out, F.lit(day).alias("dt"))
    )


def quarantine(db_dumps: DataFrame, table: str, day: str) -> DataFrame:
    """Lines of one table and day whose field count is wrong: source_table, dt, line."""
    return (
        _lines(db_dumps, table, day)
        .filter(F.size(_split(table)) != len(DUMP_COLUMNS[table]))
        .select("source_table", "dt", "line")
    )


def dump_table(db_dumps: DataFrame, table: str, day: str) -> DataFrame:
    """Typed rows of one table's dump where repeated identical lines count once.

    The dimension builds read catalog tables this way.
    """
    lines = _lines(db_dumps, table, day).select("source_table", "dt", "line").distinct()
    return read_snapshot(lines, table, day)


def dump_tables(db_dumps: DataFrame, tables: list[str], day: str) -> dict[str, DataFrame]:
    """Several tables of one day's dump in one pass: one filter and one de-duplication, then a split.

    All branches share the same de-duplicated lines, so Spark scans the dump
    and shuffles it once instead of once per table.
    """
    lines = (db_dumps.filter((F.col("dt") == day) & F.col("source_table").isin(list(tables)))
             .select("source_table", "dt", "line").distinct())
    return {t: read_snapshot(lines, t, day) for t in tables}
