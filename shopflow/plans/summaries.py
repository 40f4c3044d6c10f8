"""Summary tables: fixed-grain aggregates over one day, the last n days, or to date.

Every 1-day summary groups by `dt` as well, so a fact covering many days is
summarised in one pass. Aggregation always happens before the dimension
lookup, so the join sees one row per group and not one per fact row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timecols import add_days
from shopflow.settings import MONEY

SKU_ATTRS = ["sku_name", "category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
             "category3_name", "tm_id", "tm_name"]
PROVINCE_ATTRS = ["province_name", "area_code", "iso_code", "iso_3166_2"]
AMOUNTS = [("split_original_amount", "order_original_amount"), ("split_activity_amount", "activity_reduce_amount"),
           ("split_coupon_amount", "coupon_reduce_amount"), ("split_total_amount", "order_total_amount")]


def money_sum(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)


def _sku_lookup(dim_sku: DataFrame) -> DataFrame:
    return dim_sku.select(F.col("id").alias("sku_id"), *SKU_ATTRS)


def _province_lookup(dim_province: DataFrame) -> DataFrame:
    return dim_province.select(F.col("id").alias("province_id"), *PROVINCE_ATTRS)


def _order_measures(suffix: str) -> list[Column]:
    return [F.count_distinct("order_id").alias(f"order_count{suffix}"),
            F.sum("sku_num").alias(f"order_num{suffix}"),
            *[money_sum(src).alias(f"{dst}{suffix}") for src, dst in AMOUNTS]]


ORDER_MEASURES_1D = ["order_count_1d", "order_num_1d", "order_original_amount_1d", "activity_reduce_amount_1d",
                     "coupon_reduce_amount_1d", "order_total_amount_1d"]


def user_sku_order_1d(order_detail: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Per user, SKU and day: distinct orders, units and four amounts, with SKU attributes."""
    agg = order_detail.groupBy("user_id", "sku_id", "dt").agg(*_order_measures("_1d"))
    return agg.join(_sku_lookup(dim_sku), "sku_id", "left").select(
        "user_id", "sku_id", *SKU_ATTRS, *ORDER_MEASURES_1D, "dt")


def user_order_1d(order_detail: DataFrame) -> DataFrame:
    """Per user and day: distinct orders, units (sum of sku_num) and four amounts."""
    return order_detail.groupBy("user_id", "dt").agg(*_order_measures("_1d")).select(
        "user_id", *ORDER_MEASURES_1D, "dt")


def user_cart_add_1d(cart_add: DataFrame) -> DataFrame:
    """Per user and day: cart additions and added units."""
    return cart_add.groupBy("user_id", "dt").agg(
        F.count(F.lit(1)).alias("cart_add_count_1d"), F.sum("sku_num").alias("cart_add_num_1d")
    ).select("user_id", "cart_add_count_1d", "cart_add_num_1d", "dt")


def user_payment_1d(payment: DataFrame) -> DataFrame:
    """Per user and day: paid orders, units and paid amount."""
    return payment.groupBy("user_id", "dt").agg(
        F.count_distinct("order_id").alias("payment_count_1d"), F.sum("sku_num").alias("payment_num_1d"),
        money_sum("split_payment_amount").alias("payment_amount_1d"),
    ).select("user_id", "payment_count_1d", "payment_num_1d", "payment_amount_1d", "dt")


PROVINCE_MEASURES_1D = ["order_count_1d", "order_original_amount_1d", "activity_reduce_amount_1d",
                        "coupon_reduce_amount_1d", "order_total_amount_1d"]


def province_order_1d(order_detail: DataFrame, dim_province: DataFrame) -> DataFrame:
    """Per province and day: distinct orders and four amount sums, with names and codes."""
    agg = order_detail.groupBy("province_id", "dt").agg(
        F.count_distinct("order_id").alias("order_count_1d"),
        *[money_sum(src).alias(f"{dst}_1d") for src, dst in AMOUNTS])
    return agg.join(_province_lookup(dim_province), "province_id", "left").select(
        "province_id", *PROVINCE_ATTRS, *PROVINCE_MEASURES_1D, "dt")


def user_coupon_used_1d(coupon_used: DataFrame, dim_coupon: DataFrame) -> DataFrame:
    """Per user, coupon and day: uses, with coupon name, type and rule."""
    agg = coupon_used.groupBy("user_id", "coupon_id", "dt").agg(F.count(F.lit(1)).alias("used_count_1d"))
    cpn = dim_coupon.select(F.col("id").alias("coupon_id"), "coupon_name", "coupon_type_code", "coupon_type_name",
                            "benefit_rule")
    return agg.join(cpn, "coupon_id", "left").select(
        "user_id", "coupon_id", "coupon_name", "coupon_type_code", "coupon_type_name", "benefit_rule",
        "used_count_1d", "dt")


def sku_favor_add_1d(favor_add: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Per SKU and day: new favourites, with category and brand."""
    agg = favor_add.groupBy("sku_id", "dt").agg(F.count(F.lit(1)).alias("favor_add_count_1d"))
    attrs = [a for a in SKU_ATTRS]
    return agg.join(_sku_lookup(dim_sku), "sku_id", "left").select("sku_id", *attrs, "favor_add_count_1d", "dt")


SESSION_KEYS = ["session_id", "mid_id", "brand", "model", "operate_system", "version_code", "channel"]
VISITOR_KEYS = ["mid_id", "brand", "model", "operate_system", "page_id"]


def session_page_view_1d(page_view: DataFrame) -> DataFrame:
    """Per session, device attributes and day: viewing time (ms) and pages."""
    return page_view.groupBy(*SESSION_KEYS, "dt").agg(
        F.sum("during_time").alias("during_time_1d"), F.count(F.lit(1)).alias("page_count_1d")
    ).select(*SESSION_KEYS, "during_time_1d", "page_count_1d", "dt")


def visitor_page_view_1d(page_view: DataFrame) -> DataFrame:
    """Per device, page and day: viewing time (ms) and views."""
    return page_view.groupBy(*VISITOR_KEYS, "dt").agg(
        F.sum("during_time").alias("during_time_1d"), F.count(F.lit(1)).alias("view_count_1d")
    ).select(*VISITOR_KEYS, "during_time_1d", "view_count_1d", "dt")


def _in_last(n: int, day: str) -> Column:
    return (F.col("dt") >= add_days(day, -(n - 1))) & (F.col("dt") <= day)


def _sum_last(c: str, n: int, day: str, money: bool = False) -> Column:
    zero = F.lit(0).cast(MONEY) if money else F.lit(0)
    total = F.sum(F.when(_in_last(n, day), F.col(c)).otherwise(zero))
    return total.cast(MONEY) if money else total


ND_MEASURES = [("order_count", False), ("order_num", False), ("order_original_amount", True),
               ("activity_reduce_amount", True), ("coupon_reduce_amount", True), ("order_total_amount", True)]


def user_sku_order_nd(user_sku_1d: DataFrame, dim_sku: DataFrame, day: str) -> DataFrame:
    """Per user and SKU: the last 7 and 30 days' measures in one pass; idle 7-day values are 0."""
    rows = user_sku_1d.filter(_in_last(30, day))
    aggs = [_sum_last(f"{m}_1d", n, day, money).alias(f"{m}_{n}d") for n in (7, 30) for m, money in ND_MEASURES]
    agg = rows.groupBy("user_id", "sku_id").agg(*aggs)
    return agg.join(_sku_lookup(dim_sku), "sku_id", "left").select(
        "user_id", "sku_id", *SKU_ATTRS, *[f"{m}_{n}d" for n in (7, 30) for m, _ in ND_MEASURES],
        F.lit(day).alias("dt"))


PROVINCE_ND = [("order_count", False), ("order_original_amount", True), ("activity_reduce_amount", True),
               ("coupon_reduce_amount", True), ("order_total_amount", True)]


def province_order_nd(province_1d: DataFrame, dim_province: DataFrame, day: str) -> DataFrame:
    """Per province: the last 7 and 30 days' distinct orders and four amounts."""
    rows = province_1d.filter(_in_last(30, day))
    aggs = [_sum_last(f"{m}_1d", n, day, money).alias(f"{m}_{n}d") for n in (7, 30) for m, money in PROVINCE_ND]
    agg = rows.groupBy("province_id").agg(*aggs)
    return agg.join(_province_lookup(dim_province), "province_id", "left").select(
        "province_id", *PROVINCE_ATTRS, *[f"{m}_{n}d" for n in (7, 30) for m, _ in PROVINCE_ND],
        F.lit(day).alias("dt"))


TD_COLUMNS = ["user_id", "order_date_first", "order_date_last", "order_count_td", "order_num_td",
              "original_amount_td", "activity_reduce_amount_td", "coupon_reduce_amount_td", "total_amount_td", "dt"]


def _td_from_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("date_id").alias("order_date_first"), F.max("date_id").alias("order_date_last"),
        F.count_distinct("order_id").alias("order_count_td"), F.sum("sku_num").alias("order_num_td"),
        money_sum("split_original_amount").alias("original_amount_td"),
        money_sum("split_activity_amount").alias("activity_reduce_amount_td"),
        money_sum("split_coupon_amount").alias("coupon_reduce_amount_td"),
        money_sum("split_total_amount").alias("total_amount_td"),
    )


def user_order_td(lines: DataFrame, day: str, previous: DataFrame | None = None) -> DataFrame:
    """Per user: first and last order day and lifetime totals up to `day`.

    Without `previous`, `lines` is all order lines up to the day (the first
    build). With `previous` (yesterday's table), `lines` is only today's lines
    and the two are combined, which equals the full recompute when an order's
    lines arrive on one day.
    """
    today = _td_from_lines(lines)
    if previous is None:
        return today.withColumn("dt", F.lit(day)).select(*TD_COLUMNS)
    both = previous.drop("dt").unionByName(today)
    return both.groupBy("user_id").agg(
        F.min("order_date_first").alias("order_date_first"), F.max("order_date_last").alias("order_date_last"),
        F.sum("order_count_td").alias("order_count_td"), F.sum("order_num_td").alias("order_num_td"),
        *[money_sum(c).alias(c) for c in ["original_amount_td", "activity_reduce_amount_td",
                                          "coupon_reduce_amount_td", "total_amount_td"]],
    ).withColumn("dt", F.lit(day)).select(*TD_COLUMNS)


def user_login_td(logins: DataFrame, day: str, previous: DataFrame | None = None) -> DataFrame:
    """Per user: first and last login day and number of logins up to `day` (same two modes)."""
    today = logins.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("date_id").alias("login_date_first"), F.max("date_id").alias("login_date_last"),
        F.count(F.lit(1)).alias("login_count_td"))
    if previous is not None:
        today = previous.drop("dt").unionByName(today).groupBy("user_id").agg(
            F.min("login_date_first").alias("login_date_first"), F.max("login_date_last").alias("login_date_last"),
            F.sum("login_count_td").alias("login_count_td"))
    return today.withColumn("dt", F.lit(day)).select(
        "user_id", "login_date_first", "login_date_last", "login_count_td", "dt")


def _with_brand(order_detail: DataFrame, dim_sku: DataFrame) -> DataFrame:
    brands = dim_sku.select(F.col("id").alias("sku_id"), "tm_id", "tm_name")
    return order_detail.join(brands, "sku_id", "inner")


def brand_order_1d(order_detail: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Per brand and day: distinct orders and distinct buyers (lines of unknown SKUs dropped)."""
    return _with_brand(order_detail, dim_sku).groupBy("tm_id", "dt").agg(
        F.max("tm_name").alias("tm_name"), F.count_distinct("order_id").alias("order_count_1d"),
        F.count_distinct("user_id").alias("order_user_count_1d"),
    ).select("tm_id", "tm_name", "order_count_1d", "order_user_count_1d", "dt")


def brand_user_order_1d(order_detail: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Per brand, user and day: distinct orders. Lines of unknown SKUs or users form groups of their own."""
    brands = dim_sku.select(F.col("id").alias("sku_id"), "tm_id", "tm_name")
    return order_detail.join(brands, "sku_id", "left").groupBy("tm_id", "tm_name", "user_id", "dt").agg(
        F.count_distinct("order_id").alias("order_count_1d")).select("tm_id", "tm_name", "user_id", "order_count_1d", "dt")


def brand_order_nd(order_detail: DataFrame, dim_sku: DataFrame, day: str) -> DataFrame:
    """Per brand: last 7 and 30 days' orders and distinct buyers, in one aggregation.

    Orders are counted as distinct (order, day) pairs, which equals the sum of
    the daily distinct counts; buyers are distinct over the whole range.
    """
    lines = _with_brand(order_detail.filter(_in_last(30, day)), dim_sku)
    in7 = _in_last(7, day)
    return lines.groupBy("tm_id").agg(
        F.max("tm_name").alias("tm_name"),
        F.count_distinct(F.when(in7, F.col("order_id")), F.col("dt")).alias("order_count_7d"),
        F.count_distinct(F.when(in7, F.col("user_id"))).alias("order_user_count_7d"),
        F.count_distinct(F.col("order_id"), F.col("dt")).alias("order_count_30d"),
        F.count_distinct("user_id").alias("order_user_count_30d"),
    ).select("tm_id", "tm_name", "order_count_7d", "order_user_count_7d", "order_count_30d",
             "order_user_count_30d", F.lit(day).alias("dt"))
