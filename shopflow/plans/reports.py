"""Business reports. Each starts with a `dt` column holding the report day.

Reports over several trailing periods (1, 7 and 30 days) scan their input
once: the input is filtered to the longest period first, so the date filter
still prunes, and each row is then fanned out to the periods it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.rates import fraction_2dp, percent_2dp, truncated_mean
from shopflow.functions.timecols import add_days, epoch_seconds_of_local_text
from shopflow.settings import MONEY, RECENT_DAYS


def _dt(day: str) -> Column:
    return F.lit(day).alias("dt")


def _period_rows(df: DataFrame, day: str, date_col: str = "dt", periods=RECENT_DAYS) -> DataFrame:
    """Each row once per trailing period [day-n+1, day] that contains its date."""
    longest = max(periods)
    lo = add_days(day, -(longest - 1))
    rows = df.filter((F.col(date_col) >= lo) & (F.col(date_col) <= day))
    ages = F.datediff(F.to_date(F.lit(day)), F.to_date(F.col(date_col)))
    fan = F.filter(F.array(*[F.lit(n) for n in periods]), lambda n: n > ages)
    return rows.withColumn("recent_days", F.explode(fan))


def traffic_stats_by_channel(session_1d: DataFrame, day: str) -> DataFrame:
    """Per period and channel: visitors, truncated mean session seconds and pages, sessions, bounce rate."""
    rows = _period_rows(session_1d, day)
    return rows.groupBy("recent_days", "channel").agg(
        F.count_distinct("mid_id").alias("uv_count"),
        truncated_mean(F.sum("during_time_1d"), F.count("during_time_1d"), 1000).alias("avg_duration_sec"),
        truncated_mean(F.sum("page_count_1d"), F.count("page_count_1d")).alias("avg_page_count"),
        F.count(F.lit(1)).alias("sv_count"),
        fraction_2dp(F.count_if(F.col("page_count_1d") == 1), F.count(F.lit(1))).alias("bounce_rate"),
    ).select(_dt(day), F.col("recent_days").cast("int"), "channel", "uv_count", "avg_duration_sec",
             "avg_page_count", "sv_count", "bounce_rate")


def page_path(page_view_rows: DataFrame, day: str) -> DataFrame:
    """Counts of page-to-page steps within sessions; the step after a session's last view is 'out'."""
    views = page_view_rows.filter(F.col("dt") == day)
    w = Window.partitionBy("session_id").orderBy("ts", "msg_offset")
    step = F.row_number().over(w)
    nxt = F.lead("page_id").over(w)
    edges = views.select(
        F.concat(F.lit("step-"), step.cast("string"), F.lit(":"), F.col("page_id")).alias("source"),
        F.concat(F.lit("step-"), (step + 1).cast("string"), F.lit(":"),
                 F.coalesce(nxt, F.lit("out"))).alias("target"))
    return edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("path_count")).select(
        _dt(day), "source", "target", "path_count")


def user_change(logins: DataFrame, day: str) -> DataFrame:
    """Churned users (last login exactly day-7) and users back after more than 7 days away.

    Both to-date states (at day and at day-1) come from one aggregation per
    user: the last login overall and the last login before `day`.
    """
    per_user = logins.filter((F.col("date_id") <= day) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("date_id").alias("last"),
        F.max(F.when(F.col("date_id") < day, F.col("date_id"))).alias("prev_last"))
    back = (F.col("last") == day) & F.col("prev_last").isNotNull() & (
        F.datediff(F.to_date(F.lit(day)), F.to_date("prev_last")) > 7)
    return per_user.agg(
        F.count_if(F.col("last") == add_days(day, -7)).alias("user_churn_count"),
        F.count_if(back).alias("user_back_count"),
    ).select(_dt(day), "user_churn_count", "user_back_count")


def user_retention(login_td: DataFrame, day: str) -> DataFrame:
    """Per first-login day in [day-7, day-1]: cohort size, users active on `day`, retention percent."""
    cohort = login_td.filter((F.col("login_date_first") >= add_days(day, -7))
                             & (F.col("login_date_first") <= add_days(day, -1)))
    return cohort.groupBy(F.col("login_date_first").alias("create_date")).agg(
        F.count_if(F.col("login_date_last") == day).alias("retention_count"),
        F.count(F.lit(1)).alias("new_user_count"),
    ).select(
        _dt(day), "create_date",
        F.datediff(F.to_date(F.lit(day)), F.to_date("create_date")).cast("int").alias("retention_day"),
        "retention_count", "new_user_count",
        percent_2dp(F.col("retention_count"), F.col("new_user_count")).alias("retention_rate"))


def user_stats(login_td: DataFrame, day: str) -> DataFrame:
    """Per period: new users (first login in range) and active users (last login in range)."""
    def in_range(c, n):
        return (F.col(c) >= add_days(day, -(n - 1))) & (F.col(c) <= day)

    one = login_td.agg(*[
        F.struct(F.lit(n).alias("recent_days"), F.count_if(in_range("login_date_first", n)).alias("new_user_count"),
                 F.count_if(in_range("login_date_last", n)).alias("active_user_count")).alias(f"p{n}")
        for n in RECENT_DAYS])
    return one.select(F.explode(F.array(*[F.col(f"p{n}") for n in RECENT_DAYS])).alias("p")).select(
        _dt(day), F.col("p.recent_days").cast("int").alias("recent_days"), "p.new_user_count",
        "p.active_user_count")


def user_action_funnel(visitor_1d: DataFrame, cart_1d: DataFrame, order_1d: DataFrame,
                       payment_1d: DataFrame, day: str) -> DataFrame:
    """One day's independent stage sizes: home and detail devices, cart, order and payment users.

    The stages are stacked as (stage, member) rows and counted in one global
    aggregate, which always yields exactly one row.
    """
    pages = visitor_1d.filter((F.col("dt") == day) & F.col("page_id").isin("home", "good_detail")).select(
        F.col("page_id").alias("stage"), F.col("mid_id").alias("member"))

    def users(df, stage):
        return df.filter((F.col("dt") == day) & F.col("user_id").isNotNull()).select(
            F.lit(stage).alias("stage"), F.col("user_id").alias("member"))

    stacked = pages.unionByName(users(cart_1d, "cart")).unionByName(users(order_1d, "order")).unionByName(
        users(payment_1d, "payment")).filter(F.col("member").isNotNull()).distinct()
    return stacked.agg(*[F.count_if(F.col("stage") == s).alias(f"{n}_count") for s, n in [
        ("home", "home"), ("good_detail", "good_detail"), ("cart", "cart"), ("order", "order"),
        ("payment", "payment")]]).select(_dt(day), "home_count", "good_detail_count", "cart_count",
                                         "order_count", "payment_count")


def new_order_user_stats(order_td: DataFrame, day: str) -> DataFrame:
    """Per period: users whose first ever order falls in the period (null users ignored)."""
    users = order_td.filter(F.col("user_id").isNotNull())
    one = users.agg(*[F.count_if((F.col("order_date_first") >= add_days(day, -(n - 1)))
                                 & (F.col("order_date_first") <= day)).alias(f"c{n}") for n in RECENT_DAYS])
    return one.select(F.explode(F.array(*[F.struct(F.lit(n).alias("recent_days"),
                                                   F.col(f"c{n}").alias("new_order_user_count"))
                                          for n in RECENT_DAYS])).alias("p")).select(
        _dt(day), F.col("p.recent_days").cast("int").alias("recent_days"), "p.new_order_user_count")


def order_continuously_user_count(order_1d: DataFrame, day: str) -> DataFrame:
    """Users who ordered on three consecutive days within the last 7 days.

    Each user has at most 7 distinct order days in range, so the window per
    user is small whatever the user's order volume.
    """
    days = order_1d.filter((F.col("dt") >= add_days(day, -6)) & (F.col("dt") <= day)
                           & F.col("user_id").isNotNull()).select("user_id", "dt").distinct()
    w = Window.partitionBy("user_id").orderBy("dt")
    run = days.withColumn("ahead2", F.lead("dt", 2).over(w)).filter(
        F.datediff(F.to_date("ahead2"), F.to_date("dt")) == 2)
    return run.agg(F.count_distinct("user_id").alias("order_continuously_user_count")).select(
        _dt(day), "order_continuously_user_count")


def repeat_purchase_by_brand(user_sku_nd: DataFrame, day: str) -> DataFrame:
    """Per brand over 30 days: percent of buyers whose summed per-SKU order count exceeds one."""
    per_user = user_sku_nd.filter(F.col("user_id").isNotNull() & F.col("tm_id").isNotNull()).groupBy(
        "user_id", "tm_id").agg(F.max("tm_name").alias("tm_name"), F.sum("order_count_30d").alias("n"))
    return per_user.filter(F.col("n") >= 1).groupBy("tm_id").agg(
        F.max("tm_name").alias("tm_name"), F.count_if(F.col("n") > 1).alias("rep"), F.count(F.lit(1)).alias("all")
    ).select(_dt(day), "tm_id", "tm_name", percent_2dp(F.col("rep"), F.col("all")).alias("order_repeat_rate"))


def _order_stats(user_sku_1d: DataFrame, user_sku_nd: DataFrame, day: str, keys: list[str]) -> DataFrame:
    one = user_sku_1d.filter(F.col("dt") == day).select(
        *keys, "user_id", F.lit(1).alias("recent_days"), F.col("order_count_1d").alias("order_count"))
    nd = user_sku_nd.filter(F.col("dt") == day).select(
        *keys, "user_id", F.explode(F.array(
            F.struct(F.lit(7).alias("n"), F.col("order_count_7d").alias("c")),
            F.struct(F.lit(30).alias("n"), F.col("order_count_30d").alias("c")))).alias("p")).select(
        *keys, "user_id", F.col("p.n").alias("recent_days"), F.col("p.c").alias("order_count"))
    rows = one.unionByName(nd).filter(F.col("order_count") > 0)
    return rows.groupBy("recent_days", *keys).agg(
        F.sum("order_count").alias("order_count"), F.count_distinct("user_id").alias("order_user_count"))


def _exact_order_stats(order_detail: DataFrame, dim_sku: DataFrame, day: str, keys: list[str]) -> DataFrame:
    attrs = dim_sku.select(F.col("id").alias("sku_id"), *keys)
    rows = _period_rows(order_detail.join(attrs, "sku_id", "left"), day)
    return rows.groupBy("recent_days", *keys).agg(
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("user_id").alias("order_user_count"))


BRAND_KEYS = ["tm_id", "tm_name"]
CATEGORY_KEYS = ["category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
                 "category3_name"]


def order_stats_by_brand(user_sku_1d: DataFrame, user_sku_nd: DataFrame, day: str,
                         exact_from: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per period and brand: orders (sum of per-SKU order counts) and distinct buyers.

    One order holding two SKUs of a brand counts twice. Pass
    `exact_from=(order_detail, dim_sku)` to count distinct orders from lines.
    """
    agg = (_exact_order_stats(*exact_from, day, BRAND_KEYS) if exact_from
           else _order_stats(user_sku_1d, user_sku_nd, day, BRAND_KEYS))
    return agg.select(_dt(day), F.col("recent_days").cast("int"), *BRAND_KEYS, "order_count", "order_user_count")


def order_stats_by_category(user_sku_1d: DataFrame, user_sku_nd: DataFrame, day: str,
                            exact_from: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per period and three-level category path: orders and distinct buyers (as the brand report)."""
    agg = (_exact_order_stats(*exact_from, day, CATEGORY_KEYS) if exact_from
           else _order_stats(user_sku_1d, user_sku_nd, day, CATEGORY_KEYS))
    return agg.select(_dt(day), F.col("recent_days").cast("int"), *CATEGORY_KEYS, "order_count",
                      "order_user_count")


def sku_cart_top3_by_category(cart_snapshot: DataFrame, dim_sku: DataFrame, day: str, k: int = 3) -> DataFrame:
    """Per category, SKUs ranked by units in carts; rank <= k with ties kept (gaps after ties)."""
    sku = dim_sku.select(F.col("id").alias("sku_id"), F.col("sku_name").alias("dim_sku_name"), *CATEGORY_KEYS)
    per_sku = cart_snapshot.filter(F.col("dt") == day).groupBy("sku_id").agg(F.sum("sku_num").alias("cart_num"))
    ranked = per_sku.join(sku, "sku_id", "inner").withColumn(
        "rk", F.rank().over(Window.partitionBy("category1_id", "category2_id", "category3_id")
                            .orderBy(F.col("cart_num").desc())))
    return ranked.filter(F.col("rk") <= k).select(
        _dt(day), *CATEGORY_KEYS, "sku_id", F.col("dim_sku_name").alias("sku_name"), "cart_num",
        F.col("rk").cast("int"))


def sku_favor_top3_by_brand(sku_favor_1d: DataFrame, day: str, k: int = 3) -> DataFrame:
    """Per brand, SKUs ranked by the day's new favourites; rank <= k with ties kept."""
    rows = sku_favor_1d.filter(F.col("dt") == day)
    ranked = rows.withColumn("rk", F.rank().over(Window.partitionBy("tm_id").orderBy(
        F.col("favor_add_count_1d").desc())))
    return ranked.filter(F.col("rk") <= k).select(
        _dt(day), "tm_id", "tm_name", "sku_id", "sku_name", F.col("favor_add_count_1d").alias("favor_count"),
        F.col("rk").cast("int"))


def order_to_pay_interval_avg(trade_flow: DataFrame, day: str) -> DataFrame:
    """Mean seconds from order to payment over orders paid on `day`, truncated; null when none."""
    paid = trade_flow.filter(F.col("payment_date_id") == day)
    gap = epoch_seconds_of_local_text("payment_time") - epoch_seconds_of_local_text("order_time")
    return paid.agg(truncated_mean(F.sum(gap), F.count(gap)).alias("order_to_pay_interval_avg")).select(
        _dt(day), "order_to_pay_interval_avg")


PROVINCE_COLS = ["province_id", "province_name", "area_code", "iso_code", "iso_3166_2"]


def order_by_province(province_1d: DataFrame, province_nd: DataFrame, day: str) -> DataFrame:
    """Per period and province: orders and the pre-discount order amount; one row per province and period."""
    one = province_1d.filter(F.col("dt") == day).select(
        F.lit(1).alias("recent_days"), *PROVINCE_COLS, F.col("order_count_1d").alias("order_count"),
        F.col("order_original_amount_1d").alias("order_total_amount"))
    nd = province_nd.filter(F.col("dt") == day)
    parts = [one] + [nd.select(F.lit(n).alias("recent_days"), *PROVINCE_COLS,
                               F.col(f"order_count_{n}d").alias("order_count"),
                               F.col(f"order_original_amount_{n}d").alias("order_total_amount"))
                     for n in (7, 30)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(_dt(day), F.col("recent_days").cast("int"), *PROVINCE_COLS, "order_count",
                      F.col("order_total_amount").cast(MONEY))


def coupon_stats(user_coupon_1d: DataFrame, day: str) -> DataFrame:
    """Per coupon: the day's uses and distinct users."""
    return user_coupon_1d.filter(F.col("dt") == day).groupBy("coupon_id").agg(
        F.max("coupon_name").alias("coupon_name"), F.sum("used_count_1d").alias("used_count"),
        F.count_distinct("user_id").alias("used_user_count"),
    ).select(_dt(day), "coupon_id", "coupon_name", "used_count", "used_user_count")
