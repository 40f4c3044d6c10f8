"""Dimension tables built from the daily dumps and the change feed.

Catalog dimensions are rebuilt from one day's dumps; the user dimension is a
type-2 history kept from the change feed. Lookups against catalog tables are
plain left joins: the catalog sides are small, so Spark broadcasts them when
their measured size is under `spark.sql.autoBroadcastJoinThreshold` and
shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.timecols import add_days
from shopflow.settings import OPEN_END
from shopflow.sources.changefeed import fields, shop_changes
from shopflow.sources.dumps import dump_table, dump_tables

USER_COLUMNS = ("id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday",
                "gender", "create_time", "operate_time")


def _text(c):
    return F.col(c).cast("string")


def _dic(db_dumps: DataFrame, day: str) -> DataFrame:
    return dump_table(db_dumps, "base_dic", day).select("dic_code", "dic_name")


def dim_sku(db_dumps: DataFrame, day: str) -> DataFrame:
    """One row per SKU with SPU, three category levels, brand and attribute sets."""
    t = dump_tables(db_dumps, ["sku_info", "spu_info", "base_category3", "base_category2", "base_category1",
                               "base_trademark", "sku_attr_value", "sku_sale_attr_value"], day)
    sku = t["sku_info"]
    spu = t["spu_info"].select(F.col("id").alias("spu_id"), "spu_name")
    c3 = t["base_category3"].select(
        F.col("id").alias("category3_id"), F.col("name").alias("category3_name"), "category2_id")
    c2 = t["base_category2"].select(
        F.col("id").alias("category2_id"), F.col("name").alias("category2_name"), "category1_id")
    c1 = t["base_category1"].select(F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    tm = t["base_trademark"].select(F.col("id").alias("tm_id"), "tm_name")
    attr_fields = ("attr_id", "value_id", "attr_name", "value_name")
    attrs = (
        t["sku_attr_value"]
        .select("sku_id", *attr_fields).distinct()
        .groupBy("sku_id")
        .agg(F.sort_array(F.collect_list(F.struct(*attr_fields))).alias("sku_attr_values"))
    )
    sale_fields = ("sale_attr_id", "sale_attr_value_id", "sale_attr_name", "sale_attr_value_name")
    sale_attrs = (
        t["sku_sale_attr_value"]
        .select("sku_id", *sale_fields).distinct()
        .groupBy("sku_id")
        .agg(F.sort_array(F.collect_list(F.struct(*sale_fields))).alias("sku_sale_attr_values"))
    )
    return (
        sku.join(spu, "spu_id", "left")
        .join(c3, "category3_id", "left")
        .join(c2, "category2_id", "left")
        .join(c1, "category1_id", "left")
        .join(tm, "tm_id", "left")
        .join(attrs, sku["id"] == attrs["sku_id"], "left")
        .join(sale_attrs, sku["id"] == sale_attrs["sku_id"], "left")
        .select(
            sku["id"], "price", "sku_name", "sku_desc", "weight",
            F.when(F.col("is_sale") == "1", True).when(F.col("is_sale") == "0", False).alias("is_sale"),
            "spu_id", "spu_name", "category3_id", "category3_name", "category2_id", "category2_name",
            "category1_id", "category1_name", "tm_id", "tm_name", "sku_attr_values", "sku_sale_attr_values",
            sku["create_time"], F.lit(day).alias("dt"),
        )
    )


def coupon_benefit_rule(type_code, condition_amount, condition_num, benefit_amount, benefit_discount):
    """Readable benefit rule of a coupon; null for other types or when a value is missing."""
    return (
        F.when(type_code == "3201",
               F.concat(F.lit("满"), condition_amount.cast("string"), F.lit("元减"),
                        benefit_amount.cast("string"), F.lit("元")))
        .when(type_code == "3202",
              F.concat(F.lit("满"), condition_num.cast("string"), F.lit("件打"),
                       benefit_discount.cast("string"), F.lit("折")))
        .when(type_code == "3203", F.concat(F.lit("减"), benefit_amount.cast("string"), F.lit("元")))
    )


def activity_benefit_rule(type_code, condition_amount, condition_num, benefit_amount, benefit_discount):
    """Readable benefit rule of a promotion rule; note the space before 折 for type 3102."""
    return (
        F.when(type_code == "3101",
               F.concat(F.lit("满"), condition_amount.cast("string"), F.lit("元减"),
                        benefit_amount.cast("string"), F.lit("元")))
        .when(type_code == "3102",
              F.concat(F.lit("满"), condition_num.cast("string"), F.lit("件打"),
                       benefit_discount.cast("string"), F.lit(" 折")))
        .when(type_code == "3103", F.concat(F.lit("打"), benefit_discount.cast("string"), F.lit("折")))
    )


def dim_coupon(db_dumps: DataFrame, day: str) -> DataFrame:
    """One row per coupon with decoded type and range names and a benefit rule."""
    c = dump_table(db_dumps, "coupon_info", day)
    dic = _dic(db_dumps, day)
    ctype = dic.select(F.col("dic_code").alias("coupon_type"), F.col("dic_name").alias("coupon_type_name"))
    rtype = dic.select(F.col("dic_code").alias("range_type"), F.col("dic_name").alias("range_type_name"))
    return (
        c.join(ctype, "coupon_type", "left").join(rtype, "range_type", "left")
        .select(
            "id", "coupon_name", F.col("coupon_type").alias("coupon_type_code"), "coupon_type_name",
            "condition_amount", "condition_num", "activity_id", "benefit_amount", "benefit_discount",
            coupon_benefit_rule(F.col("coupon_type"), F.col("condition_amount"), F.col("condition_num"),
                                F.col("benefit_amount"), F.col("benefit_discount")).alias("benefit_rule"),
            "create_time", F.col("range_type").alias("range_type_code"), "range_type_name", "limit_num",
            "taken_count", "start_time", "end_time", "operate_time", "expire_time", F.lit(day).alias("dt"),
        )
    )


def dim_activity(db_dumps: DataFrame, day: str) -> DataFrame:
    """One row per promotion rule with its activity, decoded type and benefit rule."""
    rule = dump_table(db_dumps, "activity_rule", day).alias("r")
    info = dump_table(db_dumps, "activity_info", day).alias("i")
    dic = _dic(db_dumps, day).alias("d")
    return (
        rule.join(info, F.col("r.activity_id") == F.col("i.id"), "left")
        .join(dic, F.col("r.activity_type") == F.col("d.dic_code"), "left")
        .select(
            F.col("r.id").alias("activity_rule_id"), F.col("i.id").alias("activity_id"), "i.activity_name",
            F.col("r.activity_type").alias("activity_type_code"), F.col("d.dic_name").alias("activity_type_name"),
            "i.activity_desc", "i.start_time", "i.end_time", F.col("i.create_time"),
            "r.condition_amount", "r.condition_num", "r.benefit_amount", "r.benefit_discount",
            activity_benefit_rule(F.col("r.activity_type"), F.col("r.condition_amount"), F.col("r.condition_num"),
                                  F.col("r.benefit_amount"), F.col("r.benefit_discount")).alias("benefit_rule"),
            "r.benefit_level", F.lit(day).alias("dt"),
        )
    )


def dim_province(db_dumps: DataFrame, day: str) -> DataFrame:
    """One row per province with area and ISO codes and its region's name."""
    p = dump_table(db_dumps, "base_province", day)
    r = dump_table(db_dumps, "base_region", day).select(F.col("id").alias("region_id"), "region_name")
    return p.join(r, "region_id", "left").select(
        "id", F.col("name").alias("province_name"), "area_code", "iso_code", "iso_3166_2", "region_id",
        "region_name", F.lit(day).alias("dt"))


def dim_promotion_pos(db_dumps: DataFrame, day: str) -> DataFrame:
    """Daily snapshot of promotion slots."""
    return dump_table(db_dumps, "promotion_pos", day)


def dim_promotion_refer(db_dumps: DataFrame, day: str) -> DataFrame:
    """Daily snapshot of referral channels."""
    return dump_table(db_dumps, "promotion_refer", day)


def dim_date(spark: SparkSession, holiday_days: DataFrame, start: str, end: str) -> DataFrame:
    """Calendar of every day in [start, end] with ISO week, quarter, working day and holiday."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d"))
    hol = holiday_days.select(F.col("date_id").alias("_hid"), F.col("holiday_id").alias("_holiday"),
                              F.col("is_workday").alias("_workday"))
    weekday = F.weekday("d") + 1  # 1 = Monday .. 7 = Sunday
    return (
        days.join(hol, F.col("d").cast("string") == F.col("_hid"), "left")
        .select(
            F.col("d").cast("string").alias("date_id"),
            F.weekofyear("d").alias("week_id"),
            weekday.alias("week_day"),
            F.dayofmonth("d").alias("day"),
            F.month("d").alias("month"),
            F.quarter("d").alias("quarter"),
            F.year("d").alias("year"),
            F.when(F.col("_hid").isNotNull(), F.col("_workday"))
             .otherwise(F.when(weekday <= 5, F.lit("1")).otherwise(F.lit("0"))).alias("is_workday"),
            F.col("_holiday").alias("holiday_id"),
        )
    )


def _user_rows(changes: DataFrame) -> DataFrame:
    return changes.select(*fields(USER_COLUMNS), "ts", "msg_offset", "dt")


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Latest row per key by (ts, msg_offset)."""
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc(), F.col("msg_offset").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dim_user_init(db_topic: DataFrame, load_day: str) -> DataFrame:
    """First version [load_day, OPEN] of every user in the initial dump."""
    boot = _user_rows(shop_changes(db_topic, tables=["user_info"], types=["bootstrap-insert"]))
    return _latest(boot.filter(F.col("id").isNotNull()), ["id"]).select(
        *USER_COLUMNS, F.lit(load_day).alias("start_date"), F.lit(OPEN_END).alias("end_date"))


def user_day_versions(db_topic: DataFrame, days: list[str]) -> DataFrame:
    """Per user and day, the day's last insert or update: the version it opens."""
    ch = _user_rows(shop_changes(db_topic, tables=["user_info"], types=["insert", "update"], days=days))
    return _latest(ch.filter(F.col("id").isNotNull()), ["id", "dt"]).select(
        *USER_COLUMNS, F.col("dt").alias("start_date"))


def close_versions(versions: DataFrame) -> DataFrame:
    """End each version the day before the user's next version starts; the last stays open."""
    w = Window.partitionBy("id").orderBy("start_date")
    nxt = F.lead("start_date").over(w)
    return versions.withColumn(
        "end_date", F.when(nxt.isNull(), F.lit(OPEN_END)).otherwise(F.date_sub(F.to_date(nxt), 1).cast("string")))


def dim_user_zip(db_topic: DataFrame, load_day: str, last_day: str) -> DataFrame:
    """Type-2 user history after merging every day after load_day up to last_day.

    Equivalent to running the daily merge day by day: each day's last change
    per user opens a version and closes the previous one the day before. It
    is computed in one pass as a window over each user's version starts.
    """
    init = dim_user_init(db_topic, load_day).drop("end_date")
    days = _days_after(load_day, last_day)
    opened = user_day_versions(db_topic, days) if days else init.limit(0)
    return close_versions(init.unionByName(opened)).select(*USER_COLUMNS, "start_date", "end_date")


def dim_user_merge(history: DataFrame, db_topic: DataFrame, day: str) -> DataFrame:
    """Advance a stored type-2 history by one day (the daily load's form).

    Versions already closed stay as they are. The open version of a user who
    changed on `day` ends at day-1, and the day's last change opens
    [day, OPEN]. A re-run of the same day replaces that day's version rather
    than stacking a second one, so no version ends before it starts.
    """
    opened = user_day_versions(db_topic, [day])
    prior = history.filter(F.col("start_date") < day)  # drops a previous run of the same day
    is_open = (F.col("end_date") >= day) | (F.col("end_date") == OPEN_END)
    changed = opened.select(F.col("id").alias("_cid"))
    reopened = prior.filter(is_open).join(changed, F.col("id") == F.col("_cid"), "left")
    closed_now = reopened.withColumn(
        "end_date", F.when(F.col("_cid").isNotNull(), F.lit(add_days(day, -1))).otherwise(F.col("end_date"))
    ).drop("_cid")
    return (
        prior.filter(~is_open)
        .unionByName(closed_now)
        .unionByName(opened.withColumn("end_date", F.lit(OPEN_END)))
        .select(*USER_COLUMNS, "start_date", "end_date")
    )


def _days_after(first: str, last: str) -> list[str]:
    from shopflow.functions.timecols import day_range

    return day_range(add_days(first, 1), last) if last > first else []
