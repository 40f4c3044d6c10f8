"""One function per published table, each taking (spark, tables_dir).

`tables_dir` holds the raw inputs as Parquet (`log_topic`, `db_topic`,
`db_dumps`, `rule_changes`, `holiday_days`, `keyword_vocab`). The business
calendar defaults to the shop's sample month: the initial dump is loaded on
LOAD_DAY and reports are produced for REPORT_DAY; every function takes the
days as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import warehouse
from shopflow.functions.timecols import add_days, day_range
from shopflow.plans import dimensions as dims
from shopflow.plans import facts
from shopflow.plans import reports
from shopflow.plans import summaries as sums
from shopflow.sources import behaviorlog, changefeed, dumps
from shopflow.scratch import new_work_dir, stage
from shopflow.settings import OPEN_END
from shopflow.tables import read_table

LOAD_DAY = "2026-03-01"
REPORT_DAY = "2026-03-31"
CALENDAR = ("2025-01-01", "2026-12-31")


def _t(spark, d, name):
    return read_table(spark, d, name)


def _last_days(day: str, n: int) -> list[str]:
    return day_range(add_days(day, -(n - 1)), day)


def _daily_days(load_day: str, day: str) -> list[str]:
    return day_range(add_days(load_day, 1), day) if day > load_day else []


# ------------------------------------------------------------------ raw scans

def read_snapshot(spark: SparkSession, tables_dir: str, table: str = "sku_info", day: str = REPORT_DAY,
                  quarantine_dir: str | None = None) -> DataFrame:
    """Typed rows of one table's dump; malformed lines are stored as Parquet in the quarantine folder."""
    lines = _t(spark, tables_dir, "db_dumps")
    folder = quarantine_dir or f"{new_work_dir(spark, 'quarantine')}/{table}"
    dumps.quarantine(lines, table, day).write.mode("append").parquet(folder)
    return dumps.read_snapshot(lines, table, day)


def read_log(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return behaviorlog.read_log(_t(spark, tables_dir, "log_topic"), day)


def read_changes(spark: SparkSession, tables_dir: str, table: str = "cart_info", day: str = REPORT_DAY) -> DataFrame:
    from shopflow.sources.ingest import read_changes as _rc

    return _rc(_t(spark, tables_dir, "db_topic"), table, day)


# ------------------------------------------------------------------ dimensions

def dim_sku(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day)


def dim_coupon(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return dims.dim_coupon(_t(spark, tables_dir, "db_dumps"), day)


def dim_activity(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return dims.dim_activity(_t(spark, tables_dir, "db_dumps"), day)


def dim_province(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return dims.dim_province(_t(spark, tables_dir, "db_dumps"), day)


def dim_promotion_pos(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return dims.dim_promotion_pos(_t(spark, tables_dir, "db_dumps"), day)


def dim_promotion_refer(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return dims.dim_promotion_refer(_t(spark, tables_dir, "db_dumps"), day)


def dim_date(spark: SparkSession, tables_dir: str, start: str = CALENDAR[0], end: str = CALENDAR[1]) -> DataFrame:
    return dims.dim_date(spark, _t(spark, tables_dir, "holiday_days"), start, end)


def dim_user_init(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY) -> DataFrame:
    return dims.dim_user_init(_t(spark, tables_dir, "db_topic"), load_day)


def dim_user_zip(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY, day: str = REPORT_DAY) -> DataFrame:
    return dims.dim_user_zip(_t(spark, tables_dir, "db_topic"), load_day, day)


# ------------------------------------------------------------------ facts

def fact_cart_add(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_cart_add(_t(spark, tables_dir, "db_topic"), [day])


def fact_order_detail(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_order_detail(_t(spark, tables_dir, "db_topic"), [day])


def fact_payment(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_payment(_t(spark, tables_dir, "db_topic"), _t(spark, tables_dir, "db_dumps"), day)


def fact_cart_snapshot(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_cart_snapshot(_t(spark, tables_dir, "db_dumps"), day)


def fact_trade_flow(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY,
                    day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_trade_flow(_t(spark, tables_dir, "db_topic"), load_day, day)


def trade_flow_merge(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY,
                     day: str = REPORT_DAY) -> DataFrame:
    """The orders still open before `day`, and its new ones, with the day's payments and finishes applied."""
    topic = _t(spark, tables_dir, "db_topic")
    before = stage(facts.fact_trade_flow(topic, load_day, add_days(day, -1)))
    return warehouse.trade_flow_merge(before.filter(F.col("dt") == OPEN_END), topic, day).join(
        before.filter(F.col("dt") != OPEN_END).select("id"), "id", "left_anti")


def fact_coupon_used(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_coupon_used(_t(spark, tables_dir, "db_topic"), [day])


def fact_favor_add(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_favor_add(_t(spark, tables_dir, "db_topic"), [day])


def fact_page_view(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_page_view(_t(spark, tables_dir, "log_topic"), [day])


def fact_register(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_register(_t(spark, tables_dir, "db_topic"), _t(spark, tables_dir, "log_topic"), [day])


def fact_login(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return facts.fact_login(_t(spark, tables_dir, "log_topic"), [day])


# ------------------------------------------------------------------ 1-day summaries

def _lines(spark, d, days):
    return facts.fact_order_detail(_t(spark, d, "db_topic"), days)


def user_sku_order_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.user_sku_order_1d(_lines(spark, tables_dir, [day]), dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day))


def user_order_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.user_order_1d(_lines(spark, tables_dir, [day]))


def user_cart_add_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.user_cart_add_1d(facts.fact_cart_add(_t(spark, tables_dir, "db_topic"), [day]))


def user_payment_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.user_payment_1d(fact_payment(spark, tables_dir, day))


def province_order_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.province_order_1d(_lines(spark, tables_dir, [day]),
                                  dims.dim_province(_t(spark, tables_dir, "db_dumps"), day))


def user_coupon_used_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    used = facts.fact_coupon_used(_t(spark, tables_dir, "db_topic"))
    from pyspark.sql import functions as F

    return sums.user_coupon_used_1d(used.filter(F.col("dt") == day),
                                    dims.dim_coupon(_t(spark, tables_dir, "db_dumps"), day))


def sku_favor_add_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.sku_favor_add_1d(facts.fact_favor_add(_t(spark, tables_dir, "db_topic"), [day]),
                                 dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day))


def session_page_view_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.session_page_view_1d(facts.fact_page_view(_t(spark, tables_dir, "log_topic"), [day]))


def visitor_page_view_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.visitor_page_view_1d(facts.fact_page_view(_t(spark, tables_dir, "log_topic"), [day]))


# ------------------------------------------------------------------ n-day and to-date summaries

def _user_sku_1d_range(spark, d, day, n=30):
    return sums.user_sku_order_1d(_lines(spark, d, _last_days(day, n)),
                                  dims.dim_sku(_t(spark, d, "db_dumps"), day))


def user_sku_order_nd(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    dim = stage(dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day))
    daily = sums.user_sku_order_1d(_lines(spark, tables_dir, _last_days(day, 30)), dim)
    return sums.user_sku_order_nd(daily, dim, day)


def province_order_nd(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    dim = stage(dims.dim_province(_t(spark, tables_dir, "db_dumps"), day))
    daily = sums.province_order_1d(_lines(spark, tables_dir, _last_days(day, 30)), dim)
    return sums.province_order_nd(daily, dim, day)


def _all_lines(spark, d, load_day, day):
    topic = _t(spark, d, "db_topic")
    hist = facts.fact_order_detail(topic, mode=facts.INITIAL)
    days = _daily_days(load_day, day)
    return hist.unionByName(facts.fact_order_detail(topic, days)) if days else hist


def user_order_td(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY, day: str = REPORT_DAY) -> DataFrame:
    from pyspark.sql import functions as F

    lines = _all_lines(spark, tables_dir, load_day, day).filter(F.col("date_id") <= day)
    return sums.user_order_td(lines, day)


def _logins(spark, d, load_day, day):
    return facts.fact_login(_t(spark, d, "log_topic"), day_range(load_day, day))


def user_login_td(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY, day: str = REPORT_DAY) -> DataFrame:
    return sums.user_login_td(_logins(spark, tables_dir, load_day, day), day)


def brand_order_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.brand_order_1d(_lines(spark, tables_dir, [day]), dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day))


def brand_user_order_1d(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.brand_user_order_1d(_lines(spark, tables_dir, [day]), dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day))


def brand_order_nd(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return sums.brand_order_nd(_lines(spark, tables_dir, _last_days(day, 30)),
                               dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day), day)


# ------------------------------------------------------------------ reports

def traffic_stats_by_channel(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    views = facts.fact_page_view(_t(spark, tables_dir, "log_topic"), _last_days(day, 30))
    return reports.traffic_stats_by_channel(sums.session_page_view_1d(views), day)


def page_path(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.page_path(facts.page_view_rows(_t(spark, tables_dir, "log_topic"), [day]), day)


def user_change(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY, day: str = REPORT_DAY) -> DataFrame:
    return reports.user_change(_logins(spark, tables_dir, load_day, day), day)


def user_retention(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY, day: str = REPORT_DAY) -> DataFrame:
    return reports.user_retention(user_login_td(spark, tables_dir, load_day, day), day)


def user_stats(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY, day: str = REPORT_DAY) -> DataFrame:
    return reports.user_stats(user_login_td(spark, tables_dir, load_day, day), day)


def user_action_funnel(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    views = facts.fact_page_view(_t(spark, tables_dir, "log_topic"), [day])
    return reports.user_action_funnel(
        sums.visitor_page_view_1d(views), user_cart_add_1d(spark, tables_dir, day),
        user_order_1d(spark, tables_dir, day), user_payment_1d(spark, tables_dir, day), day)


def new_order_user_stats(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY,
                         day: str = REPORT_DAY) -> DataFrame:
    return reports.new_order_user_stats(user_order_td(spark, tables_dir, load_day, day), day)


def order_continuously_user_count(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.order_continuously_user_count(sums.user_order_1d(_lines(spark, tables_dir, _last_days(day, 7))), day)


def repeat_purchase_by_brand(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.repeat_purchase_by_brand(user_sku_order_nd(spark, tables_dir, day), day)


def _brand_inputs(spark, d, day):
    from pyspark.sql import functions as F

    dim = stage(dims.dim_sku(_t(spark, d, "db_dumps"), day))
    daily = stage(sums.user_sku_order_1d(_lines(spark, d, _last_days(day, 30)), dim))
    return daily.filter(F.col("dt") == day), sums.user_sku_order_nd(daily, dim, day)


def order_stats_by_brand(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    one, nd = _brand_inputs(spark, tables_dir, day)
    return reports.order_stats_by_brand(one, nd, day)


def order_stats_by_brand_exact(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The brand report with every order counted once per brand, however many of its SKUs it holds."""
    lines = _lines(spark, tables_dir, _last_days(day, 30))
    brands = dims.dim_sku(_t(spark, tables_dir, "db_dumps"), day)
    return reports.order_stats_by_brand(lines, lines, day, exact_from=(lines, brands))


def order_stats_by_category(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    one, nd = _brand_inputs(spark, tables_dir, day)
    return reports.order_stats_by_category(one, nd, day)


def sku_cart_top3_by_category(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    dd = _t(spark, tables_dir, "db_dumps")
    return reports.sku_cart_top3_by_category(facts.fact_cart_snapshot(dd, day), dims.dim_sku(dd, day), day)


def sku_favor_top3_by_brand(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.sku_favor_top3_by_brand(sku_favor_add_1d(spark, tables_dir, day), day)


def order_to_pay_interval_avg(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY,
                              day: str = REPORT_DAY) -> DataFrame:
    return reports.order_to_pay_interval_avg(fact_trade_flow(spark, tables_dir, load_day, day), day)


def order_by_province(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    dim = stage(dims.dim_province(_t(spark, tables_dir, "db_dumps"), day))
    daily = stage(sums.province_order_1d(_lines(spark, tables_dir, _last_days(day, 30)), dim))
    return reports.order_by_province(daily, sums.province_order_nd(daily, dim, day), day)


def coupon_stats(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.coupon_stats(user_coupon_used_1d(spark, tables_dir, day), day)


# ------------------------------------------------------------------ landing and storage

def land_behavior_log(spark: SparkSession, tables_dir: str, landing_path: str | None = None) -> DataFrame:
    """Land the behaviour log by event day and return what was landed."""
    from shopflow.scratch import new_work_dir
    from shopflow.sources import ingest

    path = landing_path or new_work_dir(spark, "landed-log")
    ingest.land_behavior_log(_t(spark, tables_dir, "log_topic"), path)
    return ingest.read_landed_log(spark, path)


def land_change_feed(spark: SparkSession, tables_dir: str, landing_path: str | None = None) -> DataFrame:
    """Land the change feed by source table and event day and return what was landed."""
    from shopflow.scratch import new_work_dir
    from shopflow.sources import ingest

    path = landing_path or new_work_dir(spark, "landed-changes")
    ingest.land_change_feed(_t(spark, tables_dir, "db_topic"), path)
    return ingest.read_landed_changes(spark, path)


def load_raw_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY, work_dir: str | None = None) -> DataFrame:
    """Land both topics, register `day` into empty raw storage, and report rows per raw table."""
    from shopflow.scratch import new_work_dir
    from shopflow.sources import ingest

    base = work_dir or new_work_dir(spark, "raw-load")
    ingest.land_change_feed(_t(spark, tables_dir, "db_topic"), f"{base}/landing/db")
    ingest.land_behavior_log(_t(spark, tables_dir, "log_topic"), f"{base}/landing/log")
    ingest.load_raw_day(spark, f"{base}/landing/db", f"{base}/landing/log", f"{base}/raw", day)
    return ingest.raw_day_counts(spark, f"{base}/raw", day)


def append_report_history(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                          days: tuple[str, ...] = (add_days(REPORT_DAY, -1), REPORT_DAY, REPORT_DAY),
                          replace_day: bool = False) -> DataFrame:
    """Append the coupon report of each day in turn to its history and return the history."""
    from shopflow.scratch import new_work_dir
    from shopflow.sources.storage import append_report_history as _append

    path = history_path or new_work_dir(spark, "coupon-stats-history")
    out = None
    for d in days:
        out = _append(spark, path, coupon_stats(spark, tables_dir, d), d, replace_day=replace_day)
    return out


# ------------------------------------------------------------------ loads

def warehouse_initial_load(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY, folder: str | None = None) -> DataFrame:
    """Build a new warehouse from the first day's dump and list what was stored."""
    return warehouse.initial_load(spark, tables_dir, folder or new_work_dir(spark, "warehouse"), load_day)


def warehouse_daily_load(spark: SparkSession, tables_dir: str, load_day: str = LOAD_DAY, day: str = REPORT_DAY,
                         folder: str | None = None) -> DataFrame:
    """Land both topics, bring a new warehouse up to the day before, load `day` and list what that stored."""
    from shopflow.sources import ingest

    folder, landing = folder or new_work_dir(spark, "warehouse"), new_work_dir(spark, "landing")
    ingest.land_change_feed(_t(spark, tables_dir, "db_topic"), f"{landing}/changes")
    ingest.land_behavior_log(_t(spark, tables_dir, "log_topic"), f"{landing}/log")
    warehouse.catch_up(spark, tables_dir, folder, load_day, add_days(day, -1), landing)
    return warehouse.daily_load(spark, tables_dir, folder, day, landing=landing)
