"""Initial load plus daily loads on disk equal a recompute, and re-running a day changes nothing."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from helpers import change, epoch, topic
from shopflow import jobs, warehouse
from shopflow.plans import facts, summaries
from shopflow.settings import OPEN_END
from shopflow.sources import storage
from shopflow.sources.changefeed import shop_changes


def _same(a, b):
    return sorted(a.select(b.columns).collect(), key=str) == sorted(b.collect(), key=str)


def test_chosen_tables_are_the_only_ones_written(spark, scratch):
    warehouse.daily_load(spark, data_dir("sf0.001"), scratch, "2026-03-02", tables={"fact_cart_add", "user_cart_add_1d"})
    assert sorted(storage.list_dirs(spark, scratch)) == ["fact_cart_add", "user_cart_add_1d"]


def test_rerun_day_keeps_all_finished_orders(spark, scratch):
    """Made-up orders: 1 is opened the day before, 2 on the day itself; both finish on that day."""
    def order(i, at):
        return change("order_info", "insert", epoch(at), {"id": i, "user_id": 7, "create_time": at, "total_amount": 5.00})

    def finish(i, at):
        return change("order_status_log", "insert", epoch(at), {"id": i, "order_id": i, "order_status": "1004", "create_time": at})

    feed = topic(spark, [order(1, "2026-03-01 09:00:00"), order(2, "2026-03-02 09:00:00"),
                         finish(1, "2026-03-02 10:00:00"), finish(2, "2026-03-02 11:00:00")])
    opened = warehouse.trade_flow_merge(spark.createDataFrame([], facts.fact_trade_flow(feed, "2026-03-01", "2026-03-01").schema),
                                        feed, "2026-03-01")
    path = f"{scratch}/fact_trade_flow"
    storage.write_partition(opened, path, OPEN_END)
    for _ in range(2):
        flow = warehouse.stage(warehouse.trade_flow_merge(
            warehouse._partition(spark, scratch, "fact_trade_flow", OPEN_END, opened.schema), feed, "2026-03-02"))
        warehouse.merge_rows(spark, flow.filter(F.col("dt") != OPEN_END), scratch, "fact_trade_flow")
        storage.write_partition(flow.filter(F.col("dt") == OPEN_END), path, OPEN_END)
        stored = warehouse._read(spark, path, opened.schema)
        assert sorted((r.id, r.dt) for r in stored.collect()) == [("1", "2026-03-02"), ("2", "2026-03-02")]


def test_late_coupon_use_keeps_the_day_before(spark, scratch):
    schema = "id string, used_time string, dt string"
    for rows in ([("1", "a", "2026-03-01"), ("2", "b", "2026-03-01")], [("3", "c", "2026-03-01"), ("2", "later", "2026-03-01")]):
        warehouse.merge_rows(spark, spark.createDataFrame(rows, schema), scratch, "fact_coupon_used")
    stored = spark.read.parquet(f"{scratch}/fact_coupon_used")
    assert sorted((r.id, r.used_time) for r in stored.collect()) == [("1", "a"), ("2", "later"), ("3", "c")]


def test_running_totals_need_the_day_before(spark, scratch):
    with pytest.raises(FileNotFoundError, match="2026-03-03"):
        warehouse.daily_load(spark, data_dir("sf0.001"), scratch, "2026-03-04", tables={"user_order_td"}, with_inputs=True)


def test_first_load_of_chosen_tables_with_all_they_are_built_from(spark, scratch):
    d = data_dir("sf0.001")
    with pytest.raises(ValueError, match="no_such_table"):
        warehouse.initial_load(spark, d, scratch, "2026-03-01", tables={"no_such_table"})
    listed = warehouse.initial_load(spark, d, scratch, "2026-03-01", tables={"brand_order_1d"}, with_inputs=True)
    assert {r.table_name for r in listed.collect()} == {"brand_order_1d", "fact_order_detail", "dim_sku"}
    again = warehouse.initial_load(spark, d, scratch, "2026-03-01", tables={"brand_order_1d"})  # from what is stored
    assert sorted(again.collect()) == sorted(listed.filter("table_name = 'brand_order_1d'").collect())


def test_daily_load_lists_every_table_as_computed_alone(spark, scratch):
    """The load after a catch-up in one pass holds what each table's own job gives; a second run changes nothing."""
    d, day = data_dir("sf0.01"), "2026-03-31"
    listed = {(r.table_name, r.dt): r.row_count for r in jobs.warehouse_daily_load(spark, d, folder=scratch).collect()}
    apart = {"dim_user_zip": "end_date", "fact_trade_flow": "dt"}
    for name in {table for table, _ in listed} - {*apart, "fact_coupon_used"}:
        assert getattr(jobs, name)(spark, d).count() == listed[name, day], name
    for name, column in apart.items():
        rows = {r[0]: r["count"] for r in getattr(jobs, name)(spark, d).groupBy(column).count().collect()}
        assert {dt: n for (table, dt), n in listed.items() if table == name} == {dt: rows[dt] for table, dt in listed if table == name}
    assert ("dim_user_zip", OPEN_END) in listed and ("fact_trade_flow", day) in listed
    again = warehouse.daily_load(spark, d, scratch, day)
    assert {(r.table_name, r.dt): r.row_count for r in again.collect()} == listed


def test_brand_orders_per_user_add_up_to_the_buyers(spark):
    """Made-up lines: two SKUs of one brand in one order, an unknown SKU, a missing user."""
    lines = spark.createDataFrame([("o1", "u1", "1"), ("o1", "u1", "2"), ("o2", "u1", "1"), ("o3", None, "1"), ("o4", "u2", "9")],
                                  "order_id string, user_id string, sku_id string").withColumn("dt", F.lit("d"))
    skus = spark.createDataFrame([("1", "t", "Brand"), ("2", "t", "Brand")], "id string, tm_id string, tm_name string")
    got = {(r.tm_id, r.user_id): r.order_count_1d for r in summaries.brand_user_order_1d(lines, skus).collect()}
    assert got == {("t", "u1"): 2, ("t", None): 1, (None, "u2"): 1}


def test_merged_day_and_finished_orders_are_the_whole_snapshot(spark):
    d = data_dir("sf0.001")
    merged = jobs.trade_flow_merge(spark, d)
    before = jobs.fact_trade_flow(spark, d, day="2026-03-30").filter(F.col("dt") != OPEN_END)
    assert spark_rows(merged.select(before.columns).union(before))[1] == spark_rows(jobs.fact_trade_flow(spark, d))[1]


def test_exact_brand_orders_never_exceed_the_summed_ones(spark):
    d = data_dir("sf0.001")
    exact = {(r.recent_days, r.tm_id): r for r in jobs.order_stats_by_brand_exact(spark, d).collect()}
    summed = {(r.recent_days, r.tm_id): r for r in jobs.order_stats_by_brand(spark, d).collect()}
    assert exact and exact.keys() == summed.keys()
    assert all(r.order_count <= summed[k].order_count and r.order_user_count == summed[k].order_user_count for k, r in exact.items())
