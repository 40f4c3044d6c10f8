"""Streaming jobs: restarts neither lose nor repeat rows, and streams equal their batch definitions."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from helpers import change, epoch, log_record, topic
from shopflow import linked_streams, stream_jobs
from shopflow.sources.changefeed import shop_changes
from shopflow.streaming import behavior, changes, dimension_store, facts, firsts, keyed, topics

T = epoch("2026-03-31 10:00:00")


def _publish(spark, folder, name, payloads, start):
    """Write one more file of a made-up topic into `folder` as `<name>-<start>/...parquet` files."""
    os.makedirs(folder, exist_ok=True)
    pdf = topic(spark, payloads, start).toPandas()
    pdf.to_parquet(f"{folder}/{name}-{start:05d}.parquet", index=False, coerce_timestamps="us")


def _stream(spark, folder, name):
    return (spark.readStream.schema(topics.TOPIC_SCHEMA).option("pathGlobFilter", f"{name}-*.parquet")
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_clean_stream_restart_neither_loses_nor_repeats(spark, scratch):
    src = f"{scratch}/topic"
    _publish(spark, src, "db", [change("cart_info", "insert", T, {"id": i}) for i in range(3)], 0)
    _publish(spark, src, "db", [change("cart_info", "insert", T, {"id": 9}), "junk"], 3)
    topics.run_to_files(changes.clean_changes(_stream(spark, src, "db")), f"{scratch}/out", f"{scratch}/cp")
    _publish(spark, src, "db", [change("cart_info", "update", T + 1, {"id": 1})], 5)
    topics.run_to_files(changes.clean_changes(_stream(spark, src, "db")), f"{scratch}/out", f"{scratch}/cp")
    topics.run_to_files(changes.clean_changes(_stream(spark, src, "db")), f"{scratch}/out", f"{scratch}/cp")
    got = sorted(r.msg_offset for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [0, 1, 2, 3, 5]


def test_dimension_store_stream_equals_batch_over_batches(spark, scratch):
    rules = spark.createDataFrame([(1, "dim", '{"before":null,"after":{"source_table":"sku_info","source_type":null,'
                                   '"sink_table":"dim_sku","sink_family":"cf","sink_columns":"id,name",'
                                   '"sink_row_key":"id"},"source":{},"op":"r","ts_ms":0}')],
                                  "change_seq bigint, rule_kind string, payload string")
    src = f"{scratch}/topic"
    batches = [
        [change("sku_info", "insert", T, {"id": 1, "name": "a"}), change("sku_info", "insert", T, {"id": 2, "name": "b"})],
        [change("sku_info", "update", T + 1, {"id": 1, "name": None}), change("sku_info", "delete", T + 2, {"id": 2})],
        [change("sku_info", "insert", T + 3, {"id": 2, "name": "c"}), change("sku_info", "update", T + 4, {"id": 1, "name": " "})],
    ]
    start = 0
    writer = dimension_store.store_batch_writer(spark, f"{scratch}/store", lambda: rules)
    for b in batches:
        _publish(spark, src, "db", b, start)
        start += len(b)
        topics.run_foreach_batch(_stream(spark, src, "db"), writer, f"{scratch}/cp")
        if b is batches[1]:
            dimension_store.compact_store(spark, f"{scratch}/store")
    added = spark.read.parquet(f"{scratch}/store/changes/batch=0")
    assert added.count() == 4  # a batch holds its own changes only
    streamed = {(r.row_key, r.column_name): r.value for r in dimension_store.read_store(spark, f"{scratch}/store").collect()}
    everything = topic(spark, [p for b in batches for p in b])
    routed = changes.route_dimension_changes(changes.clean_changes(everything), changes.rule_timeline(rules))
    batch = {(r.row_key, r.column_name): r.value for r in changes.dimension_store(routed, rules).collect()}
    assert streamed == batch == {("1", "id"): "1", ("1", "name"): "a", ("2", "id"): "2", ("2", "name"): "c"}


def test_log_stream_keeps_device_state_across_batches(spark, scratch):
    src = f"{scratch}/topic"
    d1, d2 = epoch("2026-03-30 10:00:00") * 1000, epoch("2026-03-31 10:00:00") * 1000
    _publish(spark, src, "log", [log_record("A", d1, is_new="1")], 0)
    _publish(spark, src, "log", [log_record("A", d2, is_new="1"), log_record("B", d2, is_new="0")], 1)
    topics.run_foreach_batch(_stream(spark, src, "log"), behavior.log_batch_writer(spark, f"{scratch}/out"),
                             f"{scratch}/cp")
    pages = behavior.read_log_output(spark, f"{scratch}/out", "page")
    assert sorted((r.msg_offset, r.common.is_new) for r in pages.collect()) == [(0, "1"), (1, "0"), (2, "0")]


def test_sample_streams_equal_batch(spark):
    d = data_dir("sf0.001")
    streamed = stream_jobs.behavior_log_split_stream(spark, d)
    batch = behavior.split_pages(behavior.repair_new_visitor(behavior.clean_log(
        spark.read.parquet(f"{d}/log_topic.parquet")))[0])
    assert spark_rows(streamed)[1] == spark_rows(batch)[1]
    assert spark_rows(stream_jobs.dimension_store_stream(spark, d))[1] == spark_rows(
        stream_jobs.dimension_store(spark, d))[1]
    clean = stream_jobs.clean_change_stream(spark, d)
    again = changes.clean_changes(spark.read.parquet(f"{d}/db_topic.parquet"))
    assert spark_rows(clean)[1] == spark_rows(again.select(clean.columns))[1]


@pytest.mark.parametrize("stream, batch", [
    (stream_jobs.order_detail_stream_run, stream_jobs._line_rows),
    (stream_jobs.keyword_window_stream, stream_jobs.keyword_window),
    (stream_jobs.register_window_stream, stream_jobs.register_window),
    (stream_jobs.cart_add_window_stream, stream_jobs.cart_add_window),
    (stream_jobs.traffic_window_stream, stream_jobs.traffic_window),
    (stream_jobs.home_detail_window_stream, stream_jobs.home_detail_window),
    (linked_streams.login_window_stream, stream_jobs.login_window),
    (linked_streams.order_window_stream, stream_jobs.order_window),
    (linked_streams.sku_order_window_stream, stream_jobs.sku_order_window),
    (linked_streams.province_order_window_stream, stream_jobs.province_order_window),
    (linked_streams.payment_success_stream_run, stream_jobs.payment_success_stream),
], ids=lambda job: job.__name__)
def test_stream_over_ended_input_has_all_rows_of_the_batch_form(spark, stream, batch):
    d = data_dir("sf0.001")
    want = batch(spark, d)
    rows = spark_rows(want)[1]
    assert rows and spark_rows(stream(spark, d).select(want.columns))[1] == rows


def test_window_job_run_again_counts_later_rows(spark, scratch):
    """Made-up cart additions arrive between runs; the last run ends the input."""
    windows = []
    for run in range(3):
        added = [change("cart_info", "insert", T + 60 * run + at, {"id": run, "user_id": f"u{run}-{at}", "sku_id": 1, "sku_num": 1})
                 for at in (0, 30)]
        _publish(spark, f"{scratch}/in", "db_topic", added, 2 * run)
        got = stream_jobs.cart_add_window_stream(spark, f"{scratch}/in", out_dir=f"{scratch}/out", ended=run == 2)
        windows.append(sorted((r.stt[-8:], r.cart_add_uu_ct) for r in got.collect()))
    every = [(f"10:0{m}:{s}", 1) for m in range(3) for s in ("00", "30")]
    assert windows == [every[:1], every[:3], every]


def _order(order: int, user: str, ts: int) -> list[str]:
    """Made-up changes of one order with one line."""
    return [change("order_info", "insert", ts, {"id": order, "user_id": user, "province_id": 1}),
            change("order_detail", "insert", ts, {"id": 10 * order, "order_id": order, "sku_id": 7, "order_price": 5, "sku_num": 1,
                                                  "split_total_amount": 5})]


@pytest.mark.parametrize("job, columns, want", [
    (linked_streams.order_window_stream, ["order_uu_ct", "order_new_ct"], [("30 10:00:00", 1, 1), ("30 10:01:00", 1, 1), ("31 10:00:00", 1, 0)]),
    (linked_streams.sku_order_window_stream, ["sku_id", "order_amount"],
     [("30 10:00:00", "7", 5), ("30 10:01:00", "7", 5), ("31 10:00:00", "7", 5)]),
    (linked_streams.province_order_window_stream, ["province_id", "order_count"],
     [("30 10:00:00", "1", 1), ("30 10:01:00", "1", 1), ("31 10:00:00", "1", 1)]),
], ids=lambda job: getattr(job, "__name__", ""))
def test_order_windows_run_again_count_later_orders(spark, scratch, job, columns, want):
    os.makedirs(f"{scratch}/in", exist_ok=True)
    spark.read.parquet(f"{data_dir('sf0.001')}/db_dumps.parquet").toPandas().to_parquet(f"{scratch}/in/db_dumps.parquet", index=False)
    day = 86_400
    for run, (user, ts) in enumerate([("u", T - day), ("v", T - day + 60), ("u", T)]):
        _publish(spark, f"{scratch}/in", "db_topic", _order(run + 1, user, ts), 2 * run)
        got = job(spark, f"{scratch}/in", out_dir=f"{scratch}/out", ended=run == 2)
    assert sorted((r.stt[-11:], *[r[c] for c in columns]) for r in got.collect()) == want


def test_reconciliation_shows_what_a_stream_lacks(spark, scratch):
    """Made-up orders: one is paid 20 minutes later, one at once, one a day later after midnight, one never."""
    paid = [(1, T + 1200), (2, T + 60), (3, T + 15 * 3600)]
    payments = [change("payment_info", "update", ts, {"id": o, "order_id": o, "payment_status": "1602"}, {"payment_status": "1601"})
                for o, ts in paid]
    orders = [c for o in (1, 2, 3, 4) for c in _order(o, "u", T)]
    rows = topic(spark, orders + payments)
    os.makedirs(f"{scratch}/in")
    rows.toPandas().to_parquet(f"{scratch}/in/db_topic.parquet", index=False, coerce_timestamps="us")
    spark.read.parquet(f"{data_dir('sf0.001')}/db_dumps.parquet").toPandas().to_parquet(f"{scratch}/in/db_dumps.parquet", index=False)
    got = stream_jobs.stream_batch_reconciliation(spark, f"{scratch}/in", day="2026-04-01").orderBy("dt", "fact").collect()
    assert [(r.dt[-5:], r.fact, *map(int, r[2:])) for r in got] == [
        ("03-31", "order_detail", 4, 4, 0, 0, 20, 20), ("03-31", "payment", 2, 1, 1, 0, 10, 5), ("04-01", "payment", 1, 0, 1, 0, 5, 0)]


def test_cancelled_lines_and_refunds(spark):
    """Made-up orders: cancelled at the last second, a second too late, twice, and updated after their cancellation."""
    def cancel(order, ts, old, at):
        return change("order_info", "update", ts, {"id": order, "order_status": "1003", "operate_time": at}, old)

    status = {"order_status": "1001"}
    feed = [c for o in (1, 2, 3) for c in _order(o, "u", T)] + [
        cancel(1, T + 1805, status, "a"), cancel(2, T + 1806, status, "b"), cancel(3, T + 5, status, "c"), cancel(3, T + 9, status, "d"),
        cancel(3, T + 10, {"operate_time": "d"}, "e")]
    refund = {"id": 1, "order_id": 2, "refund_num": 1, "refund_amount": 0.1}
    feed += [change("order_refund_info", "insert", T + 9, refund | {"refund_amount": 4.35}), change("order_refund_info", "insert", T + 8, refund),
             change("order_refund_info", "insert", T, refund | {"id": 2, "order_id": 99}),
             change("order_refund_info", "insert", T, refund | {"id": None})]
    parsed = shop_changes(topic(spark, feed))
    lines = facts.latest_line_rows(facts.order_line_rows(parsed))
    got = facts.cancelled_line_rows(parsed, lines).collect()
    assert sorted((r.id, r.cancel_time, r.ts - T) for r in got) == [("10", "a", 1805), ("30", "d", 9)]
    got = facts.refund_rows(parsed).collect()
    assert sorted((r.id, r.province_id, str(r.refund_amount)) for r in got) == [("1", "1", "4.35"), ("2", None, "0.10")]


def _run_in_batches(spark, scratch, schema, batches, transform):
    """Write each list of made-up rows as one more file and run the stream again from its checkpoint."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        topics.run_to_files(transform(source), f"{scratch}/out", f"{scratch}/cp")
    return spark.read.parquet(f"{scratch}/out").collect()


def test_first_logins_remember_the_last_day_over_restarts(spark, scratch):
    batches = [[(1, 500, "u", "2026-03-01"), (2, 400, "u", "2026-03-01")],
               [(3, 600, "u", "2026-03-01"), (4, 700, "u", "2026-03-09"), (5, 100, "v", "2026-03-09")],
               [(6, 800, "u", "2026-03-16"), (7, 1, "u", "2026-03-02")]]
    got = _run_in_batches(spark, scratch, "msg_offset bigint, ts bigint, uid string, day string", batches, keyed.first_logins)
    assert sorted((r.msg_offset, r.uid, r.back) for r in got) == [(2, "u", 0), (4, "u", 1), (5, "v", 0), (6, "u", 0)]


def test_line_deltas_add_up_over_restarts(spark, scratch):
    schema = ("id string, sku_id string, province_id string, order_id string, ts bigint, msg_offset bigint, sku_num bigint, "
              "order_price decimal(16,2), split_total_amount decimal(16,2), split_activity_amount decimal(16,2), "
              "split_coupon_amount decimal(16,2)")

    def line(offset, ts, total, id_="a"):
        return (id_, "s", "p", "o", T + ts, offset, 2, Decimal(total), Decimal(total), None, Decimal("0.10"))

    # Line a is revised twice within 30 seconds, then sent again much later.
    batches = [[line(1, 0, "5.25"), line(2, 1, "7.00"), line(3, 0, "1.00", "b")], [line(4, 20, "6.00")], [line(5, 200, "6.00")]]
    got = _run_in_batches(spark, scratch, schema, batches, lambda rows: keyed.line_deltas(
        rows.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "30 seconds")))
    assert sorted((r.msg_offset, str(r.total_delta), str(r.original_delta), str(r.coupon_delta)) for r in got) == [
        (1, "5.25", "10.50", "0.10"), (2, "1.75", "3.50", "0.00"), (3, "1.00", "2.00", "0.10"),
        (4, "-1.00", "-2.00", "0.00"), (5, "6.00", "12.00", "0.10")]


def test_first_of_day_is_never_first_twice(spark, scratch):
    """Made-up rows arrive over four runs; one comes days late, one from a clock far ahead."""
    schema = "msg_offset bigint, ts bigint, user string, day string"
    batches = [[(1, 9, "u", "2026-03-01"), (2, 5, "u", "2026-03-01"), (3, 1, "v", "2026-03-01"), (4, 1, "v", "2099-01-01")],
               [(5, 1, "u", "2026-03-01"), (6, 2, "u", "2026-03-02")],
               [(7, 1, "u", "2026-03-08"), (8, 1, "w", "2026-03-08")],
               [(9, 0, "u", "2026-03-01"), (10, 0, "w", "2026-03-08")]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        firsts.first_of_day_stream(spark, spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/out", ["user"],
                                   ["ts", "msg_offset"])
    got = sorted(r.msg_offset for r in spark.read.parquet(f"{scratch}/out/firsts").collect())
    assert got[:3] == [2, 3, 4] and not {1, 5, 9, 10} & set(got)


def test_payload_delivered_again_days_later_counts_once(spark, scratch):
    added = change("cart_info", "insert", T, {"id": 1, "user_id": "u", "sku_id": 1, "sku_num": 1})
    other = change("cart_info", "insert", T + 1, {"id": 2, "user_id": "u", "sku_id": 1, "sku_num": 1})
    for run, payloads in enumerate(([added], [other], [added])):
        rows = topic(spark, payloads, run).withColumn("append_time", F.timestamp_seconds(F.lit(T + 3 * 86_400 * run))).toPandas()
        os.makedirs(f"{scratch}/in", exist_ok=True)
        rows.to_parquet(f"{scratch}/in/db_topic-{run}.parquet", index=False, coerce_timestamps="us")
        got = stream_jobs.cart_add_stream(spark, f"{scratch}/in", out_dir=f"{scratch}/out")
    assert sorted(r.id for r in got.collect()) == ["1", "2"]


def test_rule_added_between_micro_batches_routes_the_next_one(spark, scratch):
    def publish_rule(seq, sink):
        payload = (f'{{"before":null,"after":{{"source_table":"cart_info","source_type":"insert","sink_table":"{sink}","sink_family":null,'
                   f'"sink_columns":"id","sink_row_key":null}},"source":{{}},"op":"c","ts_ms":0}}')
        spark.createDataFrame([(seq, "fact", payload)], "change_seq bigint, rule_kind string, payload string").toPandas().to_parquet(
            f"{scratch}/in/rule_changes-{seq}.parquet", index=False)

    for run, sink in enumerate(("first", "second")):
        _publish(spark, f"{scratch}/in", "db_topic", [change("cart_info", "insert", T + run, {"id": run, "sku_id": 5})], run)
        publish_rule(run, sink)
        got = stream_jobs.route_fact_changes(spark, f"{scratch}/in", out_dir=f"{scratch}/out")
    assert sorted((r.msg_offset, r.sink_table) for r in got.collect()) == [(0, "first"), (1, "first"), (1, "second")]


def test_lookup_reads_keys_ranges_and_values(spark, scratch):
    """Made-up rows of two tables; filters on table and key reach the stored files."""
    cells = [(t, f"{k:03d}", c, v, k, k) for t in ("dim_a", "dim_b") for k in range(200) for c, v in (("id", str(k)), ("kind", "odd" if k % 2 else "even"))]
    spark.createDataFrame(cells, changes.CELL_SCHEMA).write.parquet(f"{scratch}/changes/batch=0")
    spark.createDataFrame([("dim_a", 0), ("dim_b", 0)], dimension_store.EPOCH_SCHEMA).write.parquet(f"{scratch}/epochs/batch=0")
    assert dimension_store.read_store(spark, f"{scratch}/none").count() == 0
    dimension_store.compact_store(spark, scratch)
    store = dimension_store.read_store(spark, scratch)
    assert store.count() == len(cells)

    def keys(**how):
        return sorted({r.row_key for r in changes.dimension_lookup(store, "dim_a", **how).collect()})

    assert keys(keys=["007", "199", "none"]) == ["007", "199"] and keys(key_range=("010", "013")) == ["010", "011", "012"]
    assert len(keys(where=("kind", "odd"))) == 100 and keys(where=("kind", "odd"), key_range=("000", "004")) == ["001", "003"]
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = changes.dimension_lookup(store, "dim_a", key_range=("010", "013"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "through=0" in line]
    assert scans and all("GreaterThanOrEqual(row_key,010)" in line and "EqualTo(sink_table,dim_a)" in line for line in scans)
