"""Warehouse laws: history merges, accumulating snapshots, to-date totals, storage."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import change, epoch, topic
from shopflow import jobs
from shopflow.functions.timecols import add_days, day_range
from shopflow.plans import dimensions as dims
from shopflow.plans import facts, reports, summaries
from shopflow.sources import storage
from shopflow.sources.changefeed import shop_changes
from shopflow.tables import read_table

B, D = "2026-03-01", "2026-03-31"


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.01")


def test_user_history_laws(spark, small):
    hist = dims.dim_user_zip(read_table(spark, small, "db_topic"), B, D).cache()
    assert hist.filter(F.col("end_date") == "9999-12-31").groupBy("id").count().filter("count > 1").count() == 0
    assert hist.filter(F.col("end_date") < F.col("start_date")).count() == 0
    nxt = hist.alias("a").join(hist.alias("b"), (F.col("a.id") == F.col("b.id")) & (F.col("a.start_date") < F.col("b.start_date")))
    gaps = nxt.groupBy("a.id", "a.start_date", "a.end_date").agg(F.min("b.start_date").alias("n")).filter(
        F.date_add(F.to_date("a.end_date"), 1).cast("string") != F.col("n"))
    assert gaps.count() == 0


def test_user_history_daily_merge_equals_recompute(spark, small):
    topic_df = read_table(spark, small, "db_topic")
    state = dims.dim_user_init(topic_df, B)
    last = "2026-03-05"
    for day in day_range(add_days(B, 1), last):
        state = dims.dim_user_merge(state, topic_df, day).checkpoint()
    again = dims.dim_user_merge(state, topic_df, last)
    want = dims.dim_user_zip(topic_df, B, last)
    cols = want.columns
    assert sorted(state.select(cols).collect(), key=str) == sorted(want.collect(), key=str)
    assert sorted(again.select(cols).collect(), key=str) == sorted(want.collect(), key=str)


def test_two_updates_on_a_day_leave_one_version(spark):
    t = epoch("2026-03-05 10:00:00")
    payloads = [change("user_info", "bootstrap-insert", epoch("2026-03-01 22:00:00"), {"id": 1, "name": "a"}),
                change("user_info", "update", t, {"id": 1, "name": "b"}),
                change("user_info", "update", t + 60, {"id": 1, "name": "c"}),
                change("user_info", "delete", t + 120, {"id": 1, "name": "c"})]
    rows = sorted(dims.dim_user_zip(topic(spark, payloads), B, D).collect(), key=lambda r: r.start_date)
    assert [(r.name, r.start_date, r.end_date) for r in rows] == [
        ("a", "2026-03-01", "2026-03-04"), ("c", "2026-03-05", "9999-12-31")]


def test_trade_flow_each_order_once(spark, small):
    flow = facts.fact_trade_flow(read_table(spark, small, "db_topic"), B, D)
    assert flow.count() == flow.select("id").distinct().count()
    assert flow.filter((F.col("dt") != "9999-12-31") & F.col("finish_time").isNull()).count() == 0
    assert flow.filter((F.col("dt") == "9999-12-31") & F.col("finish_time").isNotNull()).count() == 0


def test_order_totals_advance_one_day(spark, small):
    topic_df = read_table(spark, small, "db_topic")
    hist = facts.fact_order_detail(topic_df, mode=facts.INITIAL)
    yday = add_days(D, -1)
    before = hist.unionByName(facts.fact_order_detail(topic_df, day_range(add_days(B, 1), yday)))
    prev = summaries.user_order_td(before.filter(F.col("date_id") <= yday), yday)
    today = facts.fact_order_detail(topic_df, [D])
    advanced = summaries.user_order_td(today, D, previous=prev)
    full = jobs.user_order_td(spark, small)
    assert sorted(advanced.collect(), key=str) == sorted(full.collect(), key=str)


def test_login_totals_advance_one_day(spark, small):
    log = read_table(spark, small, "log_topic")
    yday = add_days(D, -1)
    prev = summaries.user_login_td(facts.fact_login(log, day_range(B, yday)), yday)
    advanced = summaries.user_login_td(facts.fact_login(log, [D]), D, previous=prev)
    assert sorted(advanced.collect(), key=str) == sorted(jobs.user_login_td(spark, small).collect(), key=str)


def test_period_sums_are_monotone(spark, small):
    nd = jobs.user_sku_order_nd(spark, small)
    assert nd.filter(F.col("order_count_7d") > F.col("order_count_30d")).count() == 0
    stats = {r.recent_days: r.new_order_user_count for r in jobs.new_order_user_stats(spark, small).collect()}
    assert stats[1] <= stats[7] <= stats[30]


def test_consecutive_days(spark):
    rows = [("u1", "2026-03-29"), ("u1", "2026-03-30"), ("u1", "2026-03-31"),
            ("u2", "2026-03-28"), ("u2", "2026-03-30"), ("u2", "2026-03-31"), (None, "2026-03-29")]
    df = spark.createDataFrame(rows, "user_id string, dt string")
    assert reports.order_continuously_user_count(df, D).first().order_continuously_user_count == 1


def test_top3_keeps_ties(spark):
    carts = spark.createDataFrame([(str(i), str(i), n, D) for i, n in enumerate([9, 7, 5, 5, 1])],
                                  "user_id string, sku_id string, sku_num bigint, dt string")
    skus = spark.createDataFrame([(str(i), f"s{i}", "c1", "n1", "c2", "n2", "c3", "n3") for i in range(5)],
                                 "id string, sku_name string, category1_id string, category1_name string, "
                                 "category2_id string, category2_name string, category3_id string, category3_name string")
    got = sorted(r.rk for r in reports.sku_cart_top3_by_category(carts, skus, D).collect())
    assert got == [1, 2, 3, 3]


def test_report_history_union_and_replace(spark, scratch, small):
    path = f"{scratch}/history"
    rows = jobs.coupon_stats(spark, small, D)
    first = storage.append_report_history(spark, path, rows, D).count()
    assert storage.append_report_history(spark, path, rows, D).count() == first
    changed = rows.withColumn("used_count", F.col("used_count") + 1)
    assert storage.append_report_history(spark, path, changed, D).count() == 2 * first
    assert storage.append_report_history(spark, path, changed, D, replace_day=True).count() == first
